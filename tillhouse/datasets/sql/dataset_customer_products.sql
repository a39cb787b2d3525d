WITH named_lines AS (
    SELECT i.* REPLACE (
        if(i.product_name <> '', i.product_name, coalesce(p.product_name, 'unknown')) AS product_name,
        if(i.category_name <> '', i.category_name, p.category_name) AS category_name
    )
    FROM fact_order_items i LEFT JOIN dim_products p USING (product_id)
), lifetimes AS (
    SELECT customer_id, phone_hash, count(*) AS orders, sum(net_revenue) AS revenue, max(business_date) AS last_date
    FROM fact_orders JOIN dim_customers USING (customer_id)
    GROUP BY ALL
)
SELECT customer_id, product_id, product_name, category_name, phone_hash,
    count(DISTINCT order_id) AS product_orders_lifetime,
    sum(quantity)::DECIMAL(18, 3) AS items_qty_lifetime,
    sum(l.net_revenue)::DECIMAL(18, 2) AS product_revenue_lifetime,
    min(l.business_date) AS first_product_order_date,
    max(l.business_date) AS last_product_order_date,
    orders AS customer_orders_lifetime,
    revenue::DECIMAL(18, 2) AS customer_revenue_lifetime,
    last_date AS customer_last_order_date
FROM named_lines l JOIN fact_orders USING (order_id) LEFT JOIN lifetimes USING (customer_id)
WHERE customer_id IS NOT NULL AND NOT is_modifier
GROUP BY ALL
