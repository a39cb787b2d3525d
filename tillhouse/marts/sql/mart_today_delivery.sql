SELECT business_date, organization_id, delivery_status,
    coalesce(organization_name, 'unknown') AS organization_name,
    count(*) AS delivery_orders,
    count(*) FILTER (is_late) AS late_orders,
    count(*) FILTER (d.is_active) AS active_deliveries,
    avg(is_late::INT)::DECIMAL(28, 13)::DECIMAL(18, 6) AS late_rate,
    avg(delivery_minutes)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_delivery_minutes,
    quantile_cont(delivery_minutes::DOUBLE, 0.9) AS p90_delivery_minutes
FROM fact_deliveries d LEFT JOIN dim_organizations USING (organization_id)
WHERE business_date = (SELECT max(business_date) FROM fact_orders)
GROUP BY ALL
