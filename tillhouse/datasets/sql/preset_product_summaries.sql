SELECT if(grouping(business_date) = 1, 'top_products', 'product_daily') AS preset,
    business_date, product_name, category_name,
    sum(quantity)::DECIMAL(18, 3) AS items_qty,
    sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
    count(DISTINCT visit) AS orders_count,
    if(sum(quantity) = 0, NULL, sum(net_revenue) / sum(quantity))::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_price
FROM (
    SELECT business_date, quantity, net_revenue, coalesce(p.product_name, 'unknown') AS product_name, p.category_name,
        (business_date, organization_id, product_id, order_id) AS visit
    FROM fact_order_items LEFT JOIN dim_products p USING (product_id)
)
GROUP BY GROUPING SETS ((product_name, category_name), (business_date, product_name, category_name))
