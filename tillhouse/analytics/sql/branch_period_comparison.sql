WITH periods AS (
    SELECT organization_id,
        count(*) FILTER (age < 28) AS orders_count,
        count(*) FILTER (age >= 28) AS previous_orders,
        sum(if(age < 28, net_revenue, 0))::DECIMAL(18, 2) AS net_revenue,
        sum(if(age >= 28, net_revenue, 0))::DECIMAL(18, 2) AS previous_revenue
    FROM (SELECT *, (SELECT max(business_date) FROM fact_orders) - business_date AS age FROM fact_orders)
    WHERE age < 56
    GROUP BY ALL
)
SELECT *,
    (net_revenue - previous_revenue)::DECIMAL(18, 2) AS revenue_delta,
    (revenue_delta / nullif(previous_revenue, 0))::DECIMAL(28, 13)::DECIMAL(18, 6) AS revenue_growth
FROM periods
