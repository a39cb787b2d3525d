WITH labelled AS (
    SELECT 'kpi_summary' AS preset, NULL::DATE AS day, NULL AS label, o.* FROM fact_orders o
    UNION ALL
    SELECT 'branch_daily', business_date, coalesce(organization_name, 'unknown'), o.*
    FROM fact_orders o LEFT JOIN dim_organizations USING (organization_id)
    UNION ALL
    SELECT 'revenue_by_source', NULL, if(order_source = '', 'unknown', order_source), o.* FROM fact_orders o
)
SELECT preset, day AS business_date, label,
    min(labelled.business_date) AS date_from, max(labelled.business_date) AS date_to,
    count(*) AS orders_count,
    sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
    sum(discount_sum)::DECIMAL(18, 2) AS discount_sum,
    sum(refund_sum)::DECIMAL(18, 2) AS refund_sum,
    avg(net_revenue)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_check,
    (sum(discount_sum) / nullif(sum(gross_revenue), 0))::DECIMAL(28, 13)::DECIMAL(18, 6) AS discount_share
FROM labelled
GROUP BY preset, day, label
