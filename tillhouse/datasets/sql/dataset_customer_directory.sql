WITH numbered AS (
    SELECT *, row_number() OVER history AS n
    FROM fact_orders
    WINDOW history AS (
        PARTITION BY customer_id ORDER BY business_date, coalesce(closed_at, opened_at, updated_at), order_id
    )
), lifetimes AS (
    SELECT customer_id,
        least(c.first_order_date, min(business_date)) AS first_order_date,
        max(business_date) AS last_order_date,
        coalesce(c.first_order_source, max(order_source) FILTER (n = 1)) AS first_order_source,
        coalesce(c.first_organization_id, max(organization_id) FILTER (n = 1)) AS first_organization_id,
        count(*) AS orders,
        sum(net_revenue) AS revenue
    FROM dim_customers c JOIN numbered USING (customer_id)
    GROUP BY customer_id, c.first_order_date, c.first_order_source, c.first_organization_id
), summary AS (
    SELECT lifetimes.* EXCLUDE (orders, revenue),
        organization_name AS first_organization_name,
        orders AS orders_count,
        orders - 1 AS repeat_orders,
        revenue::DECIMAL(18, 2) AS total_revenue,
        (revenue / orders)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_check,
        ((SELECT max(business_date) FROM fact_orders) - last_order_date)::INT AS days_since_last_order
    FROM lifetimes LEFT JOIN dim_organizations ON organization_id = first_organization_id
)
SELECT summary.*, phone_hash, customer_name, customer_surname, birthdate, gender, customer_type,
    in_blacklist, blacklist_reason
FROM summary JOIN dim_customers USING (customer_id)
