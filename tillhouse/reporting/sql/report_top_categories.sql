WITH named_lines AS (
    SELECT i.* REPLACE (
        if(i.product_name <> '', i.product_name, coalesce(p.product_name, 'unknown')) AS product_name,
        if(i.category_name <> '', i.category_name, p.category_name) AS category_name
    )
    FROM fact_order_items i LEFT JOIN dim_products p USING (product_id)
), report AS (
    SELECT category_name,
        sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
        sum(quantity)::DECIMAL(18, 3) AS quantity,
        count(DISTINCT order_id) AS orders
    FROM named_lines SEMI JOIN fact_orders USING (order_id)
    GROUP BY ALL
)
SELECT category_name,
    (row_number() OVER (ORDER BY net_revenue DESC, category_name))::INT AS position,
    * EXCLUDE (category_name)
FROM report
QUALIFY position <= 100
