WITH sales AS (
    SELECT organization_id, date_trunc('month', business_date)::DATE AS month_start, net_revenue FROM fact_orders
), all_months AS (
    SELECT organization_id,
        unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM sales))::DATE, 0
    FROM (SELECT DISTINCT organization_id FROM sales)
), months AS (
    SELECT organization_id, month_start, sum(net_revenue)::DECIMAL(18, 2) AS net_revenue
    FROM (FROM sales UNION ALL FROM all_months)
    GROUP BY ALL
), compared AS (
    SELECT *,
        lag(net_revenue) OVER history AS previous_month_revenue,
        lag(net_revenue, 12) OVER history AS previous_year_revenue,
        (net_revenue - previous_month_revenue)::DECIMAL(18, 2) AS month_delta,
        (net_revenue - previous_year_revenue)::DECIMAL(18, 2) AS year_delta
    FROM months
    WINDOW history AS (PARTITION BY organization_id ORDER BY month_start)
)
SELECT *,
    (year_delta / nullif(previous_year_revenue, 0))::DECIMAL(28, 13)::DECIMAL(18, 6) AS year_growth,
    (month_delta / nullif(sum(month_delta) OVER (PARTITION BY month_start), 0))::DECIMAL(28, 13)::DECIMAL(18, 6)
        AS growth_contribution
FROM compared
