WITH zone_days AS (
    SELECT organization_id, count(*) AS runs, count(*) FILTER (is_late) AS late,
        avg(delivery_minutes)::DECIMAL(28, 8)::DECIMAL(18, 2) AS mean_minutes,
        sum(delivery_minutes) AS minutes, count(delivery_minutes) AS timed
    FROM fact_deliveries
    WHERE (SELECT max(business_date) FROM fact_orders) - business_date BETWEEN 0 AND 29
    GROUP BY business_date, organization_id, delivery_zone
), report AS (
    SELECT coalesce(organization_name, 'unknown') AS organization_name,
        sum(runs)::BIGINT AS deliveries,
        sum(late)::BIGINT AS late_deliveries,
        (sum(late) / sum(runs))::DECIMAL(28, 13)::DECIMAL(18, 6) AS late_rate,
        avg(mean_minutes)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_delivery_minutes,
        (sum(minutes) / sum(timed))::DECIMAL(28, 8)::DECIMAL(18, 2) AS weighted_delivery_minutes
    FROM zone_days LEFT JOIN dim_organizations USING (organization_id)
    GROUP BY ALL
)
SELECT organization_name,
    (row_number() OVER (ORDER BY late_rate DESC, organization_name))::INT AS position,
    * EXCLUDE (organization_name)
FROM report
QUALIFY position <= 10
