WITH report AS (
    SELECT organization_name, delivery_zone,
        count(*) AS deliveries,
        count(DISTINCT order_id) AS orders,
        count(*) FILTER (is_late) AS late_deliveries,
        avg(is_late::INT)::DECIMAL(28, 13)::DECIMAL(18, 6) AS late_rate,
        avg(delivery_minutes)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_delivery_minutes,
        avg(delay_minutes)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_delay_minutes,
        avg(cooking_minutes)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_cooking_minutes
    FROM fact_deliveries LEFT JOIN dim_organizations USING (organization_id)
    GROUP BY ALL
)
SELECT organization_name, delivery_zone,
    (row_number() OVER (ORDER BY late_rate DESC, organization_name, delivery_zone))::INT AS position,
    * EXCLUDE (organization_name, delivery_zone)
FROM report
QUALIFY position <= 100
