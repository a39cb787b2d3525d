WITH sales AS (
    SELECT organization_id, isodow(local_time) AS iso_weekday, hour(local_time) AS open_hour, net_revenue
    FROM (SELECT *, timezone('UTC', opened_at) + INTERVAL 3 HOUR AS local_time FROM fact_orders)
    WHERE opened_at IS NOT NULL
), empty_cells AS (
    SELECT organization_id, cell // 24 + 1, cell - cell // 24 * 24, NULL
    FROM (SELECT organization_id, unnest(range(168)) AS cell FROM (SELECT DISTINCT organization_id FROM sales))
), cells AS (
    SELECT organization_id, iso_weekday::INT AS iso_weekday, open_hour::INT AS open_hour,
        count(net_revenue) AS orders_count, coalesce(sum(net_revenue), 0)::DECIMAL(18, 2) AS net_revenue
    FROM (FROM sales UNION ALL FROM empty_cells)
    GROUP BY ALL
)
SELECT *,
    (net_revenue / nullif(sum(net_revenue) OVER (PARTITION BY organization_id), 0))::DECIMAL(28, 13)::DECIMAL(18, 6)
        AS revenue_share
FROM cells
