WITH totals AS (
    SELECT business_date, organization_id, order_source,
        coalesce(organization_name, 'unknown') AS organization_name,
        count(*) AS orders_count,
        count(*) FILTER (is_cancelled) AS cancelled_orders,
        sum(gross_revenue)::DECIMAL(18, 2) AS gross_revenue,
        sum(discount_sum)::DECIMAL(18, 2) AS discount_sum,
        sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
        sum(refund_sum)::DECIMAL(18, 2) AS refund_sum,
        coalesce(sum(order_quantity), 0)::DECIMAL(18, 3) AS items_qty
    FROM (
        SELECT *, (SELECT sum(quantity) FROM fact_order_items i WHERE i.order_id = o.order_id) AS order_quantity
        FROM fact_orders o
    ) LEFT JOIN dim_organizations USING (organization_id)
    GROUP BY ALL
)
SELECT *,
    (net_revenue / orders_count)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_check,
    if(gross_revenue = 0, 0, discount_sum / gross_revenue)::DECIMAL(28, 13)::DECIMAL(18, 6) AS discount_share,
    (cancelled_orders / orders_count)::DECIMAL(28, 13)::DECIMAL(18, 6) AS cancel_rate
FROM totals
