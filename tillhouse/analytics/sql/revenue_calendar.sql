WITH calendar AS (
    SELECT unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM fact_orders
), days AS (
    SELECT calendar_date, count(order_id) AS orders_count, coalesce(sum(net_revenue), 0)::DECIMAL(18, 2) AS net_revenue
    FROM calendar LEFT JOIN fact_orders ON business_date = calendar_date
    GROUP BY ALL
)
SELECT calendar_date,
    date_trunc('week', calendar_date)::DATE AS week_start,
    date_trunc('month', calendar_date)::DATE AS month_start,
    isodow(calendar_date)::INT AS iso_weekday,
    iso_weekday > 5 AS is_weekend,
    orders_count, net_revenue,
    (SELECT sum(net_revenue)::DECIMAL(18, 2) FROM days e WHERE d.calendar_date - e.calendar_date BETWEEN 0 AND 6)
        AS revenue_7d,
    (SELECT net_revenue FROM days e WHERE e.calendar_date = d.calendar_date - 364) AS revenue_year_before
FROM days d
