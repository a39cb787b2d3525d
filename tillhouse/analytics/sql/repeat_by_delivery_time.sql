WITH placed AS (
    SELECT order_id, row_number() OVER history = 1 AS is_first_order,
        lead(order_id) OVER history IS NOT NULL AS is_followed
    FROM fact_orders
    WHERE customer_id IS NOT NULL
    WINDOW history AS (
        PARTITION BY customer_id ORDER BY business_date, coalesce(closed_at, opened_at, updated_at), order_id
    )
), latest_runs AS (
    FROM fact_deliveries
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, delivery_id DESC) = 1
)
SELECT
    CASE WHEN delivery_minutes < 45 THEN '0-45' WHEN delivery_minutes < 60 THEN '45-60'
        WHEN delivery_minutes < 90 THEN '60-90' ELSE '90+' END AS time_bucket,
    is_first_order,
    count(*) AS orders,
    count(*) FILTER (is_followed) AS followed_orders,
    avg(is_followed::INT)::DECIMAL(28, 13)::DECIMAL(18, 6) AS repeat_rate,
    avg(delivery_minutes)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_delivery_minutes
FROM placed JOIN latest_runs USING (order_id)
WHERE delivery_minutes IS NOT NULL
GROUP BY ALL
