WITH customers AS (
    SELECT customer_id, in_blacklist,
        coalesce(nullif(lower(trim(gender, ' ')), ''), 'unknown') AS gender,
        if(birthdate <= today, date_sub('year', birthdate, today) // 10 * 10, NULL)::INT AS age_from
    FROM (SELECT *, (SELECT max(business_date) FROM fact_orders) AS today FROM dim_customers)
)
SELECT gender, age_from,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (order_id IS NOT NULL) AS ordering_customers,
    count(DISTINCT customer_id) FILTER (in_blacklist) AS blacklisted_customers,
    count(order_id) AS orders_count,
    coalesce(sum(net_revenue), 0)::DECIMAL(18, 2) AS net_revenue,
    avg(net_revenue)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_check
FROM customers LEFT JOIN fact_orders USING (customer_id)
GROUP BY ALL
