SELECT date_trunc('month', business_date)::DATE AS month_start, organization_id,
    IF(is_located, floor(latitude * 100) * 0.01, NULL)::DECIMAL(12, 8) AS cell_latitude,
    IF(is_located, floor(longitude * 100) * 0.01, NULL)::DECIMAL(12, 8) AS cell_longitude,
    count(*) AS delivery_orders,
    count(*) FILTER (is_late) AS late_orders,
    avg(is_late::INT)::DECIMAL(28, 13)::DECIMAL(18, 6) AS late_rate,
    avg(delivery_minutes)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_delivery_minutes,
    quantile_cont(delivery_minutes::DOUBLE, 0.9) AS p90_delivery_minutes
FROM (SELECT *, latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS is_located FROM fact_deliveries)
GROUP BY ALL
