SELECT customer_id, phone_hash, customer_name, in_blacklist,
    (first_order_date < business_date) IS TRUE AS known_before,
    business_date AS last_order_date, order_source, organization_name, net_revenue, is_cancelled,
    ((SELECT max(business_date) FROM fact_orders) - business_date)::INT AS days_since_last_order
FROM fact_orders JOIN dim_customers USING (customer_id) LEFT JOIN dim_organizations USING (organization_id)
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
