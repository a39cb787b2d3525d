SELECT delivery_id, order_id, f.business_date,
    date_trunc('week', f.business_date)::DATE AS week_start,
    date_trunc('month', f.business_date)::DATE AS month_start,
    isodow(f.business_date)::INT AS iso_weekday,
    organization_name, customer_id, phone_hash, order_source, order_type, status AS order_status,
    delivery_zone, delivery_status, delivery_minutes, delay_minutes, cooking_minutes, courier_waiting_minutes,
    is_late, f.is_active, courier_name, latitude, longitude
FROM fact_deliveries f
LEFT JOIN dim_organizations USING (organization_id)
LEFT JOIN fact_orders USING (order_id)
LEFT JOIN dim_customers USING (customer_id)
