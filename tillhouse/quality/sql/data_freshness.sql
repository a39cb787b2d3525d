WITH facts (table_name, organization_id, updated_at, business_date) AS (
    SELECT 'fact_orders', organization_id, updated_at, business_date FROM fact_orders
    UNION ALL SELECT 'fact_order_items', organization_id, updated_at, business_date FROM fact_order_items
    UNION ALL SELECT 'fact_payments', organization_id, updated_at, business_date FROM fact_payments
    UNION ALL SELECT 'fact_discounts', organization_id, updated_at, business_date FROM fact_discounts
    UNION ALL SELECT 'fact_deliveries', organization_id, updated_at, business_date FROM fact_deliveries
    UNION ALL SELECT 'fact_losses', organization_id, updated_at, business_date FROM fact_losses
    UNION ALL SELECT 'fact_stoplists', organization_id, updated_at, NULL FROM fact_stoplists
), latest AS (
    SELECT table_name, organization_id, count(*) AS rows_count,
        max(updated_at) AS last_updated_at, max(business_date) AS last_business_date,
        epoch_us((SELECT max(updated_at) FROM facts)) - epoch_us(max(updated_at)) AS gap
    FROM facts
    GROUP BY table_name, organization_id
)
SELECT * EXCLUDE (gap), gap // 60000000 AS minutes_behind, gap > 5 * 60000000 AS is_stale
FROM latest
