SELECT loss_id AS operation_id, order_id, f.business_date,
    date_trunc('week', f.business_date)::DATE AS week_start,
    date_trunc('month', f.business_date)::DATE AS month_start,
    isodow(f.business_date)::INT AS iso_weekday,
    organization_name, customer_id, phone_hash, order_source, order_type, status AS order_status,
    loss_type AS operation_type, loss_reason AS operation_reason, loss_sum AS operation_sum,
    employee_id, loss_comment AS operation_comment
FROM fact_losses f
LEFT JOIN dim_organizations USING (organization_id)
LEFT JOIN fact_orders USING (order_id)
LEFT JOIN dim_customers USING (customer_id)
