WITH stops AS (
    SELECT *,
        epoch_us(coalesce(ended_at, (SELECT max(updated_at) FROM fact_orders))) - epoch_us(started_at) AS micros
    FROM fact_stoplists
    WHERE ended_at IS NULL OR timezone('UTC', ended_at)::DATE = (SELECT max(business_date) FROM fact_orders)
    QUALIFY row_number() OVER (
        PARTITION BY organization_id, product_id, started_at ORDER BY updated_at DESC, stoplist_id DESC
    ) = 1
)
SELECT organization_id, product_id, started_at,
    (SELECT max(business_date) FROM fact_orders) AS business_date,
    coalesce(organization_name, 'unknown') AS organization_name,
    coalesce(product_name, 'unknown') AS product_name,
    category_name,
    (micros / 60e6)::DECIMAL(28, 8)::DECIMAL(18, 2) AS duration_minutes,
    avg_revenue_per_hour,
    (avg_revenue_per_hour * micros / 3600e6)::DECIMAL(28, 8)::DECIMAL(18, 2) AS lost_revenue_estimate
FROM stops LEFT JOIN dim_organizations USING (organization_id) LEFT JOIN dim_products USING (product_id)
