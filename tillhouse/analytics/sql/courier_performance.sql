WITH couriers AS (
    SELECT organization_id, courier_employee_id,
        first(courier_name ORDER BY updated_at DESC, delivery_id DESC) FILTER (courier_name <> '') AS courier_name,
        count(*) AS deliveries,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT business_date) AS days_worked,
        count(*) FILTER (is_late) AS late_deliveries,
        avg(is_late::INT)::DECIMAL(28, 13)::DECIMAL(18, 6) AS late_rate,
        avg(delivery_minutes)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_delivery_minutes,
        avg(courier_waiting_minutes)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_courier_waiting_minutes
    FROM fact_deliveries
    WHERE courier_employee_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY organization_id ORDER BY late_rate) AS punctuality_rank
FROM couriers
