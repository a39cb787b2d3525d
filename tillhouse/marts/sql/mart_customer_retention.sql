WITH dated AS (
    SELECT o.*, least(c.first_order_date, min(business_date) OVER (PARTITION BY customer_id)) AS first_date
    FROM fact_orders o JOIN dim_customers c USING (customer_id)
), cohorts AS (
    SELECT date_trunc('month', first_date)::DATE AS cohort_month,
        date_trunc('month', business_date)::DATE AS order_month,
        order_source,
        date_diff('month', cohort_month, order_month)::INT AS months_since_first_order,
        count(DISTINCT customer_id) AS customers_count,
        count(DISTINCT customer_id) FILTER (business_date > first_date) AS repeat_customers,
        count(*) AS orders_count,
        sum(net_revenue)::DECIMAL(18, 2) AS net_revenue
    FROM dated
    GROUP BY ALL
)
SELECT *,
    (net_revenue / orders_count)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_check,
    (net_revenue / customers_count)::DECIMAL(28, 8)::DECIMAL(18, 2) AS ltv,
    (repeat_customers / customers_count)::DECIMAL(28, 13)::DECIMAL(18, 6) AS retention_rate
FROM cohorts
