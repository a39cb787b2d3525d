WITH named_lines AS (
    SELECT i.* REPLACE (
        if(i.product_name <> '', i.product_name, coalesce(p.product_name, 'unknown')) AS product_name,
        if(i.category_name <> '', i.category_name, p.category_name) AS category_name
    )
    FROM fact_order_items i LEFT JOIN dim_products p USING (product_id)
)
SELECT order_item_id, order_id, l.business_date,
    date_trunc('week', l.business_date)::DATE AS week_start,
    date_trunc('month', l.business_date)::DATE AS month_start,
    isodow(l.business_date)::INT AS iso_weekday,
    hour(timezone('UTC', opened_at))::INT AS open_hour,
    organization_name, customer_id, phone_hash, order_source, status AS order_status, is_cancelled,
    product_id, product_name, category_name, quantity, l.net_revenue, cost_sum,
    (l.net_revenue - cost_sum)::DECIMAL(18, 2) AS profit_sum,
    if(l.net_revenue = 0, NULL, profit_sum / l.net_revenue)::DECIMAL(28, 13)::DECIMAL(18, 6) AS margin_rate,
    is_deleted, is_modifier
FROM named_lines l
LEFT JOIN dim_organizations USING (organization_id)
JOIN fact_orders USING (order_id)
LEFT JOIN dim_customers USING (customer_id)
