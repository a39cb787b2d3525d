WITH totals AS (
    SELECT business_date, organization_id, product_id,
        coalesce(organization_name, 'unknown') AS organization_name,
        coalesce(p.product_name, 'unknown') AS product_name,
        p.category_name,
        sum(quantity)::DECIMAL(18, 3) AS items_qty,
        sum(gross_revenue)::DECIMAL(18, 2) AS gross_revenue,
        sum(discount_sum)::DECIMAL(18, 2) AS discount_sum,
        sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
        sum(cost_sum)::DECIMAL(18, 2) AS cost_sum,
        sum(net_revenue - cost_sum)::DECIMAL(18, 2) AS profit_sum,
        count(DISTINCT order_id) AS orders_count
    FROM fact_order_items
    LEFT JOIN dim_products p USING (product_id)
    LEFT JOIN dim_organizations USING (organization_id)
    GROUP BY ALL
)
SELECT *,
    if(net_revenue = 0, 0, cost_sum / net_revenue)::DECIMAL(28, 13)::DECIMAL(18, 6) AS food_cost_percent,
    if(items_qty = 0, 0, net_revenue / items_qty)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_price,
    if(net_revenue = 0, NULL, profit_sum / net_revenue)::DECIMAL(28, 13)::DECIMAL(18, 6) AS margin_rate
FROM totals
