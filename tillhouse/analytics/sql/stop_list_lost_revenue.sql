WITH stops AS (
    SELECT *, (timezone('UTC', started_at) + INTERVAL 3 HOUR)::DATE AS start_date,
        epoch_us(coalesce(ended_at, (SELECT max(updated_at) FROM fact_stoplists))) - epoch_us(started_at) AS micros
    FROM fact_stoplists
    WHERE organization_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY organization_id, product_id, started_at ORDER BY updated_at DESC, stoplist_id DESC
    ) = 1
), measured AS (
    SELECT s.organization_id, s.product_id, started_at,
        coalesce(sum(net_revenue), 0)::DECIMAL(18, 2) AS revenue_28d,
        greatest(micros, 0) / 3600e6 AS stop_hours
    FROM stops s LEFT JOIN fact_order_items i
        ON i.organization_id = s.organization_id AND i.product_id = s.product_id
        AND start_date - business_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, revenue_28d / 672 AS revenue_per_hour, revenue_per_hour * stop_hours AS lost_revenue_estimate
FROM measured
