WITH bought AS (
    SELECT customer_id, product_id, p.category_name, quantity
    FROM fact_order_items i JOIN fact_orders USING (order_id) LEFT JOIN dim_products p USING (product_id)
    WHERE NOT i.is_deleted AND NOT is_modifier AND product_id IS NOT NULL
), best_products AS (
    SELECT customer_id, product_id AS favorite_product_id, sum(quantity)::DECIMAL(18, 3) AS favorite_product_qty
    FROM bought
    GROUP BY customer_id, product_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, product_id) = 1
), best_categories AS (
    SELECT customer_id, category_name AS favorite_category
    FROM bought
    WHERE category_name <> ''
    GROUP BY customer_id, category_name
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, category_name) = 1
), customers AS (
    SELECT customer_id, count(*) AS orders_count,
        ((max(business_date) - min(business_date)) / nullif(count(*) - 1, 0))::DECIMAL(28, 8)::DECIMAL(18, 2)
            AS avg_days_between_orders
    FROM fact_orders
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM customers LEFT JOIN best_products USING (customer_id) LEFT JOIN best_categories USING (customer_id)
