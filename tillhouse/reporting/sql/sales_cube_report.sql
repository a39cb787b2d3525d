SELECT business_date, organization_id,
    if(operator_name <> '', operator_name, 'unknown') AS operator_name,
    count(DISTINCT order_id) AS orders_count,
    sum(quantity)::DECIMAL(18, 3) AS items_qty,
    sum(gross_revenue)::DECIMAL(18, 2) AS gross_revenue,
    sum(discount_sum)::DECIMAL(18, 2) AS discount_sum,
    sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
    sum(cost_sum)::DECIMAL(18, 2) AS cost_sum
FROM fact_order_items LEFT JOIN (SELECT order_id, operator_name FROM fact_orders) USING (order_id)
GROUP BY ALL
