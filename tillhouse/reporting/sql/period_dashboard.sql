WITH known_orders AS (
    SELECT customer_id, business_date, row_number() OVER (PARTITION BY customer_id ORDER BY business_date) AS n
    FROM fact_orders JOIN dim_customers USING (customer_id)
), ranges AS (
    SELECT range_name, least(greatest(last_day - days + 1, first_day), last_day) AS date_from, last_day AS date_to
    FROM (
        SELECT *, (SELECT max(business_date) FROM fact_orders) - back AS last_day,
            (SELECT min(business_date) FROM fact_orders) AS first_day
        FROM (VALUES ('today', 1, 0), ('yesterday', 1, 1), ('7d', 7, 0), ('30d', 30, 0)) quick (range_name, days, back)
    )
), sales AS (
    SELECT range_name, count(*) AS orders_count,
        sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
        sum(refund_sum)::DECIMAL(18, 2) AS refund_sum,
        avg(net_revenue)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_check,
        (sum(discount_sum) / nullif(sum(gross_revenue), 0))::DECIMAL(28, 13)::DECIMAL(18, 6) AS discount_share
    FROM ranges JOIN fact_orders ON business_date BETWEEN date_from AND date_to
    GROUP BY ALL
), visitors AS (
    SELECT range_name, count(DISTINCT customer_id) AS customers,
        count(DISTINCT customer_id) FILTER (n = 1) AS new_customers,
        count(DISTINCT customer_id) FILTER (n > 1) AS repeat_customers
    FROM ranges LEFT JOIN known_orders ON business_date BETWEEN date_from AND date_to
    WHERE date_from >= (SELECT min(business_date) FROM known_orders)
        AND date_to <= (SELECT max(business_date) FROM known_orders)
    GROUP BY ALL
)
SELECT * FROM ranges LEFT JOIN sales USING (range_name) LEFT JOIN visitors USING (range_name)
