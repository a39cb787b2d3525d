SELECT order_id, customer_id, business_date, organization_name, order_source, is_cancelled, net_revenue,
    phone_hash, gender, customer_type, in_blacklist,
    row_number() OVER history AS order_number_by_customer,
    (business_date - lag(business_date) OVER history)::INT AS days_since_previous_order,
    count(*) OVER lifetime AS customer_orders_lifetime,
    (sum(net_revenue) OVER lifetime)::DECIMAL(18, 2) AS customer_revenue_lifetime,
    (avg(net_revenue) OVER lifetime)::DECIMAL(28, 8)::DECIMAL(18, 2) AS customer_avg_check_lifetime,
    max(business_date) OVER lifetime AS last_order_date,
    ((SELECT max(business_date) FROM fact_orders) - max(business_date) OVER lifetime)::INT AS days_since_last_order
FROM fact_orders o JOIN dim_customers USING (customer_id) LEFT JOIN dim_organizations USING (organization_id)
WINDOW lifetime AS (PARTITION BY customer_id),
    history AS (PARTITION BY customer_id ORDER BY business_date, coalesce(closed_at, opened_at, o.updated_at), order_id)
