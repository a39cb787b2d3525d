WITH numbered AS (
    SELECT *, row_number() OVER history AS n, lag(business_date) OVER history AS previous_date
    FROM fact_orders
    WHERE customer_id IS NOT NULL
    WINDOW history AS (
        PARTITION BY customer_id ORDER BY business_date, coalesce(closed_at, opened_at, updated_at), order_id
    )
)
SELECT order_id, customer_id, organization_id, business_date, order_source, net_revenue,
    n AS order_number_by_customer,
    (business_date - previous_date)::INT AS days_since_previous_order,
    n = 1 AS is_first_order,
    n > 1 AS is_repeat_order
FROM numbered
