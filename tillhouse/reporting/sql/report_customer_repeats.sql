WITH known_orders AS (
    SELECT customer_id, business_date, net_revenue,
        row_number() OVER (PARTITION BY customer_id ORDER BY business_date) AS n,
        count(*) OVER (PARTITION BY customer_id) AS all_orders,
        sum(net_revenue) OVER (PARTITION BY customer_id) AS all_revenue
    FROM fact_orders JOIN dim_customers USING (customer_id)
)
SELECT business_date,
    (row_number() OVER (ORDER BY business_date DESC))::INT AS position,
    count(DISTINCT customer_id) AS customers,
    count(*) AS orders,
    sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
    avg(net_revenue)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_check,
    count(*) FILTER (n = 1) AS new_customers,
    count(DISTINCT customer_id) FILTER (n > 1) AS repeat_customers,
    avg(all_orders)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_lifetime_orders,
    avg(all_revenue)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_lifetime_revenue
FROM known_orders
GROUP BY business_date
QUALIFY position <= 90
