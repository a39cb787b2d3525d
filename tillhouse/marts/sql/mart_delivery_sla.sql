SELECT business_date, organization_id, delivery_zone,
    coalesce(organization_name, 'unknown') AS organization_name,
    count(*) AS delivery_orders,
    count(*) FILTER (is_late) AS late_orders,
    avg(is_late::INT)::DECIMAL(28, 13)::DECIMAL(18, 6) AS late_rate,
    avg((NOT is_late)::INT)::DECIMAL(28, 13)::DECIMAL(18, 6) AS sla_rate,
    avg(delivery_minutes)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_delivery_minutes,
    quantile_cont(delivery_minutes::DOUBLE, 0.9) AS p90_delivery_minutes,
    quantile_cont(delivery_minutes::DOUBLE, 0.95) AS p95_delivery_minutes,
    avg(delay_minutes)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_delay_minutes,
    avg(cooking_minutes)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_cooking_minutes,
    avg(courier_waiting_minutes)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_courier_waiting_minutes
FROM fact_deliveries LEFT JOIN dim_organizations USING (organization_id)
GROUP BY ALL
