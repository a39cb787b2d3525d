WITH paid_orders AS (
    SELECT order_id, o.business_date, o.organization_id, net_revenue,
        coalesce(sum(payment_sum), 0) AS paid, count(payment_id) AS payments
    FROM fact_orders o LEFT JOIN fact_payments USING (order_id)
    GROUP BY ALL
)
SELECT business_date, organization_id,
    count(*) AS orders_count,
    sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
    sum(paid)::DECIMAL(18, 2) AS payment_sum,
    sum(paid - net_revenue)::DECIMAL(18, 2) AS difference,
    count(*) FILTER (100 * (paid - net_revenue) > payments) AS overpaid_orders,
    count(*) FILTER (100 * (net_revenue - paid) > payments) AS underpaid_orders,
    count(*) FILTER (payments = 0) AS unpaid_orders
FROM paid_orders
GROUP BY ALL
