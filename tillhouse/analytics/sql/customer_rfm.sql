WITH customers AS (
    SELECT customer_id,
        ((SELECT max(business_date) FROM fact_orders) - max(business_date))::INT AS recency_days,
        count(*) AS frequency,
        sum(net_revenue)::DECIMAL(18, 2) AS monetary
    FROM fact_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score,
    concat(r_score, f_score, m_score) AS rfm_segment
FROM customers
