WITH paid AS (
    SELECT order_id, sum(payment_sum) AS amount,
        array_to_string(list_sort(list(DISTINCT coalesce(payment_group, 'unknown'))), ', ') AS payment_groups
    FROM fact_payments
    GROUP BY ALL
), latest_runs AS (
    FROM fact_deliveries
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, delivery_id DESC) = 1
), report AS (
    SELECT date_trunc('month', o.business_date)::DATE AS month_start, payment_groups,
        count(*) AS orders,
        count(DISTINCT customer_id) AS customers,
        sum(gross_revenue)::DECIMAL(18, 2) AS gross_revenue,
        sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
        sum(discount_sum)::DECIMAL(18, 2) AS discount_sum,
        avg(net_revenue)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_check,
        coalesce(sum(amount), 0)::DECIMAL(18, 2) AS payment_sum,
        count(*) FILTER (is_late) AS late_orders
    FROM fact_orders o LEFT JOIN paid USING (order_id) LEFT JOIN latest_runs USING (order_id)
    GROUP BY ALL
)
SELECT month_start, payment_groups,
    (row_number() OVER (ORDER BY orders DESC, month_start, payment_groups))::INT AS position,
    * EXCLUDE (month_start, payment_groups)
FROM report
QUALIFY position <= 1000
