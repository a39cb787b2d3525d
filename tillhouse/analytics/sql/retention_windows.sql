WITH customers AS (
    SELECT min(business_date) AS first_date,
        list(business_date ORDER BY business_date)[2] - first_date AS gap,
        (SELECT max(business_date) FROM fact_orders) - first_date AS tenure
    FROM fact_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT date_trunc('month', first_date)::DATE AS cohort_month,
    count(*) AS customers,
    count(gap) AS repeat_customers,
    (count(gap) / count(*))::DECIMAL(28, 13)::DECIMAL(18, 6) AS repeat_rate,
    avg(gap)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_days_to_second_order,
    count(*) FILTER (tenure >= 7) AS eligible_7d,
    count(*) FILTER (tenure >= 14) AS eligible_14d,
    count(*) FILTER (tenure >= 30) AS eligible_30d,
    (avg(if(gap <= 7, 1, 0)) FILTER (tenure >= 7))::DECIMAL(28, 13)::DECIMAL(18, 6) AS retention_7d,
    (avg(if(gap <= 14, 1, 0)) FILTER (tenure >= 14))::DECIMAL(28, 13)::DECIMAL(18, 6) AS retention_14d,
    (avg(if(gap <= 30, 1, 0)) FILTER (tenure >= 30))::DECIMAL(28, 13)::DECIMAL(18, 6) AS retention_30d
FROM customers
GROUP BY ALL
