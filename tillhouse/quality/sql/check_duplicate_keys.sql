WITH key_counts (check_name, n) AS (
    SELECT 'order_id', count(*) FROM fact_orders GROUP BY order_id
    UNION ALL SELECT 'order_item_id', count(*) FROM fact_order_items GROUP BY order_item_id
    UNION ALL SELECT 'order_product', count(*) FROM fact_order_items GROUP BY order_id, product_id
    UNION ALL SELECT 'payment', count(*) FROM fact_payments GROUP BY order_id, payment_type, payment_sum
    UNION ALL SELECT 'discount', count(*) FROM fact_discounts GROUP BY order_id, discount_name
    UNION ALL SELECT 'delivery', count(*) FROM fact_deliveries WHERE order_id IS NOT NULL GROUP BY order_id
    UNION ALL SELECT 'stop', count(*) FROM fact_stoplists GROUP BY organization_id, product_id, started_at
    UNION ALL SELECT 'poll', count(*) FROM raw_api_polls GROUP BY poll_id
), checks AS (
    SELECT unnest(['order_id', 'order_item_id', 'order_product', 'payment', 'discount', 'delivery', 'stop', 'poll'])
        AS check_name
)
SELECT check_name,
    coalesce(sum(n), 0)::BIGINT AS rows_count,
    count(n) AS distinct_keys,
    count(*) FILTER (n > 1) AS repeated_keys,
    rows_count - distinct_keys AS surplus_rows,
    coalesce(max(n), 0) AS max_repeats
FROM checks LEFT JOIN key_counts USING (check_name)
GROUP BY check_name
