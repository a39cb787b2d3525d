WITH comparable AS (
    SELECT organization_id, net_revenue, discount_sum, days_back
    FROM (SELECT *, (SELECT max(business_date) FROM fact_orders) - business_date AS days_back FROM fact_orders)
    WHERE organization_id IS NOT NULL AND days_back IN (0, 7, 14, 21, 28)
        AND epoch_us(coalesce(closed_at, opened_at, updated_at)) + days_back * 86400000000
            <= (SELECT epoch_us(max(updated_at)) FROM fact_orders)
), sums AS (
    SELECT organization_id, measure, sum(if(days_back = 0, amount, 0)) AS observed,
        sum(if(days_back > 0, amount, 0)) * 0.25 AS norm
    FROM (UNPIVOT comparable ON net_revenue, discount_sum INTO NAME measure VALUE amount)
    GROUP BY ALL
)
SELECT organization_id, if(measure = 'net_revenue', 'revenue_low', 'discount_high') AS alert,
    observed::DECIMAL(18, 2) AS observed, norm::DECIMAL(18, 2) AS norm
FROM sums
WHERE norm > 0 AND if(measure = 'net_revenue', observed < 0.75 * norm, observed > 1.3 * norm)
UNION ALL
SELECT organization_id, 'long_stop', count(DISTINCT product_id)::DECIMAL(18, 2), NULL
FROM fact_stoplists
WHERE organization_id IS NOT NULL AND ended_at IS NULL
    AND started_at < (SELECT max(updated_at) FROM fact_orders) - INTERVAL 1 HOUR
GROUP BY organization_id
HAVING count(product_id) > 0
