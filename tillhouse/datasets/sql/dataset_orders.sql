WITH paid AS (
    SELECT order_id, sum(payment_sum) AS amount,
        array_to_string(list_sort(list(DISTINCT coalesce(payment_type, 'unknown'))), ', ') AS payment_types,
        array_to_string(list_sort(list(DISTINCT coalesce(payment_group, 'unknown'))), ', ') AS payment_groups
    FROM fact_payments
    GROUP BY ALL
), discounted AS (
    SELECT order_id, sum(discount_sum) AS amount, max(is_manual) AS any_manual,
        array_to_string(list_sort(list(DISTINCT discount_name)), ', ') AS discount_names
    FROM fact_discounts
    GROUP BY ALL
), latest_runs AS (
    FROM fact_deliveries
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, delivery_id DESC) = 1
)
SELECT order_id, o.business_date,
    date_trunc('week', o.business_date)::DATE AS week_start,
    date_trunc('month', o.business_date)::DATE AS month_start,
    isodow(o.business_date)::INT AS iso_weekday,
    hour(timezone('UTC', opened_at))::INT AS open_hour,
    organization_name, phone_hash, order_source, status, is_cancelled, gross_revenue, discount_sum, net_revenue,
    coalesce(paid.amount, 0)::DECIMAL(18, 2) AS payment_sum, payment_types, payment_groups,
    coalesce(discounted.amount, 0)::DECIMAL(18, 2) AS item_discount_sum,
    any_manual IS TRUE AS has_manual_discount, discount_names,
    delivery_zone, delivery_status, delivery_minutes, courier_name,
    r.is_late IS TRUE AS is_late, r.is_active IS TRUE AS is_active_delivery
FROM fact_orders o
LEFT JOIN dim_organizations USING (organization_id)
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN paid USING (order_id)
LEFT JOIN discounted USING (order_id)
LEFT JOIN latest_runs r USING (order_id)
