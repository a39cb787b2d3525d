WITH hourly AS (
    SELECT business_date, hour(timezone('UTC', moment))::INT AS hour, organization_id, order_source,
        coalesce(organization_name, 'unknown') AS organization_name,
        count(*) AS orders_count,
        sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
        sum(discount_sum)::DECIMAL(18, 2) AS discount_sum,
        avg(net_revenue)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_check,
        max(moment) AS last_order_at
    FROM (SELECT *, coalesce(closed_at, opened_at, updated_at) AS moment FROM fact_orders)
    LEFT JOIN dim_organizations USING (organization_id)
    WHERE business_date = (SELECT max(business_date) FROM fact_orders)
    GROUP BY ALL
)
SELECT * FROM hourly
