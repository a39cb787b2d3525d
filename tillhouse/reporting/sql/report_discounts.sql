WITH report AS (
    SELECT order_source, discount_name, is_manual,
        count(*) AS discount_rows, count(DISTINCT order_id) AS orders,
        sum(d.discount_sum)::DECIMAL(18, 2) AS discount_sum
    FROM fact_discounts d LEFT JOIN fact_orders USING (order_id)
    GROUP BY ALL
)
SELECT order_source, discount_name, is_manual,
    (row_number() OVER (ORDER BY discount_sum DESC, order_source, discount_name, is_manual))::INT AS position,
    * EXCLUDE (order_source, discount_name, is_manual)
FROM report
QUALIFY position <= 1000
