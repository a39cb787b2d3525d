WITH placed AS (
    SELECT *, row_number() OVER history = 1 AS is_first, lead(order_id) OVER history IS NOT NULL AS is_followed
    FROM fact_orders
    WINDOW history AS (
        PARTITION BY customer_id ORDER BY business_date, coalesce(closed_at, opened_at, updated_at), order_id
    )
)
SELECT discount_name,
    count(*) AS promo_orders,
    sum(gross_revenue)::DECIMAL(18, 2) AS promo_revenue,
    sum(given)::DECIMAL(18, 2) AS promo_discount,
    sum(net_revenue)::DECIMAL(18, 2) AS promo_net_revenue,
    count(customer_id) AS customer_orders,
    count(customer_id) FILTER (is_first) AS first_orders,
    count(customer_id) FILTER (is_followed) AS followed_orders,
    (followed_orders / nullif(customer_orders, 0))::DECIMAL(28, 13)::DECIMAL(18, 6) AS repeat_after_promo
FROM (SELECT discount_name, order_id, sum(discount_sum) AS given FROM fact_discounts GROUP BY ALL)
JOIN placed USING (order_id)
GROUP BY discount_name
