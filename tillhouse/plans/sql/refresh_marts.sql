WITH known_orders AS (
    SELECT o.*, least(c.first_order_date, min(business_date) OVER (PARTITION BY customer_id)) AS first_date
    FROM fact_orders o JOIN dim_customers c USING (customer_id)
), mart_rows (mart_name, amount) AS (
    SELECT 'customer_orders', net_revenue FROM fact_orders WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'customer_summary', sum(net_revenue) FROM known_orders GROUP BY customer_id
    UNION ALL
    SELECT 'customer_retention', sum(net_revenue) FROM known_orders
    GROUP BY date_trunc('month', first_date), date_trunc('month', business_date), order_source
    UNION ALL
    SELECT 'branch_kpi', sum(net_revenue) FROM fact_orders GROUP BY business_date, organization_id
    UNION ALL
    SELECT 'daily_sales', sum(net_revenue) FROM fact_orders GROUP BY business_date, organization_id, order_source
    UNION ALL
    SELECT 'product_sales', sum(net_revenue) FROM fact_order_items GROUP BY business_date, organization_id, product_id
    UNION ALL
    SELECT 'delivery_sla', count(*) FROM fact_deliveries GROUP BY business_date, organization_id, delivery_zone
    UNION ALL
    SELECT 'discount_promo', sum(discount_sum) FROM fact_discounts
    GROUP BY business_date, organization_id, discount_name, discount_type
    UNION ALL
    SELECT 'losses', sum(loss_sum) FROM fact_losses GROUP BY business_date, organization_id, loss_type, loss_reason
), marts AS (
    SELECT unnest(['customer_orders', 'customer_summary', 'customer_retention', 'branch_kpi', 'daily_sales',
        'product_sales', 'delivery_sla', 'discount_promo', 'losses']) AS mart_name
)
SELECT mart_name, count(amount) AS rows_count, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount
FROM marts LEFT JOIN mart_rows USING (mart_name)
GROUP BY mart_name
