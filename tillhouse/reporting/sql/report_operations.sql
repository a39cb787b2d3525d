WITH report AS (
    SELECT date_trunc('month', l.business_date)::DATE AS month_start, order_source, loss_type AS operation_type,
        count(*) AS operations, count(DISTINCT order_id) AS orders, sum(loss_sum)::DECIMAL(18, 2) AS operation_sum
    FROM fact_losses l LEFT JOIN fact_orders USING (order_id)
    GROUP BY ALL
)
SELECT month_start, order_source, operation_type,
    (row_number() OVER (ORDER BY operation_sum DESC, month_start, order_source, operation_type))::INT AS position,
    * EXCLUDE (month_start, order_source, operation_type)
FROM report
QUALIFY position <= 1000
