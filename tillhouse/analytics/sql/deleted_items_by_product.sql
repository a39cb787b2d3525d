SELECT product_id, coalesce(p.product_name, 'unknown') AS product_name, p.category_name,
    count(*) AS lines,
    count(*) FILTER (i.is_deleted) AS deleted_lines,
    avg(i.is_deleted::INT)::DECIMAL(28, 13)::DECIMAL(18, 6) AS deletion_rate,
    (sum(quantity) FILTER (i.is_deleted))::DECIMAL(18, 3) AS deleted_qty,
    (sum(gross_revenue) FILTER (i.is_deleted))::DECIMAL(18, 2) AS deleted_gross
FROM fact_order_items i LEFT JOIN dim_products p USING (product_id)
GROUP BY ALL
HAVING deleted_lines > 0
