WITH tested AS (
    SELECT business_date, net_revenue,
        order_source = 'app' AS eq,
        status <> 'closed' AS neq,
        business_date > DATE '2025-03-01' AS gt,
        business_date >= DATE '2025-03-01' AS gte,
        business_date < DATE '2025-03-01' AS lt,
        business_date <= DATE '2025-03-01' AS lte,
        business_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AS "between",
        regexp_matches(lower(organization_name), '(?s)кух.я') AS contains,
        NOT regexp_matches(lower(order_type), '(?s)на.*нос') AS not_contains,
        customer_id IS NULL AS is_null,
        customer_id IS NOT NULL AS not_null,
        eq AND "between" AS "and",
        true AS ignored
    FROM fact_orders LEFT JOIN dim_organizations USING (organization_id)
)
SELECT case_name, date_trunc('month', business_date)::DATE AS month_start,
    count(*) AS orders, sum(net_revenue)::DECIMAL(18, 2) AS net_revenue
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (business_date, net_revenue)) INTO NAME case_name VALUE passes)
WHERE passes
GROUP BY ALL
