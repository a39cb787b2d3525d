WITH sales AS (
    SELECT business_date, organization_id,
        coalesce(organization_name, 'unknown') AS organization_name,
        count(*) AS orders_count,
        sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
        sum(discount_sum)::DECIMAL(18, 2) AS discount_sum,
        avg(net_revenue)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_check,
        max(coalesce(closed_at, opened_at, o.updated_at)) AS last_order_at
    FROM fact_orders o LEFT JOIN dim_organizations USING (organization_id)
    WHERE business_date = (SELECT max(business_date) FROM fact_orders)
    GROUP BY ALL
), states AS (
    SELECT organization_id AS branch,
        count(is_late) AS delivery_orders,
        count(*) FILTER (is_late) AS late_orders,
        coalesce(avg(is_late::INT), 0)::DECIMAL(28, 13)::DECIMAL(18, 6) AS late_rate,
        count(*) FILTER (is_active) AS active_deliveries,
        count(stoplist_id) AS active_stoplist_items,
        greatest(0, 100 - 40 * late_rate - 2 * active_stoplist_items)::DECIMAL(18, 2) AS health_score_today
    FROM (
        SELECT organization_id FROM sales
        UNION ALL BY NAME SELECT organization_id, stoplist_id FROM fact_stoplists WHERE ended_at IS NULL
        UNION ALL BY NAME SELECT organization_id, is_late, is_active FROM fact_deliveries
        WHERE business_date = (SELECT max(business_date) FROM fact_orders)
    )
    GROUP BY organization_id
)
SELECT * EXCLUDE (branch) FROM sales JOIN states ON branch IS NOT DISTINCT FROM organization_id
