WITH named_lines AS (
    SELECT i.* REPLACE (
        if(i.product_name <> '', i.product_name, coalesce(p.product_name, 'unknown')) AS product_name,
        if(i.category_name <> '', i.category_name, p.category_name) AS category_name
    )
    FROM fact_order_items i LEFT JOIN dim_products p USING (product_id)
), purchases AS (
    SELECT customer_id, product_id, product_name, category_name,
        count(DISTINCT order_id) AS orders, sum(l.net_revenue) AS revenue
    FROM named_lines l JOIN fact_orders USING (order_id)
    WHERE NOT is_modifier
    GROUP BY ALL
)
SELECT customer_id, product_id, product_name, category_name, order_id AS period_order_id,
    orders AS product_orders_lifetime, revenue::DECIMAL(18, 2) AS product_revenue_lifetime,
    business_date, net_revenue AS period_order_revenue
FROM purchases JOIN fact_orders USING (customer_id)
