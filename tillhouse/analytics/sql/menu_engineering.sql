WITH products AS (
    SELECT product_id, coalesce(p.product_name, 'unknown') AS product_name,
        if(p.category_name <> '', p.category_name, 'unknown') AS category_name,
        sum(quantity)::DECIMAL(18, 3) AS product_qty,
        sum(net_revenue)::DECIMAL(18, 2) AS product_revenue,
        sum(net_revenue - cost_sum)::DECIMAL(18, 2) AS product_profit
    FROM fact_order_items LEFT JOIN dim_products p USING (product_id)
    GROUP BY ALL
), weighed AS (
    SELECT *, sum(product_revenue) OVER () AS menu, sum(product_revenue) OVER (PARTITION BY category_name) AS category
    FROM products
)
SELECT * EXCLUDE (menu, category),
    (product_profit / nullif(product_revenue, 0))::DECIMAL(28, 13)::DECIMAL(18, 6) AS product_margin,
    (product_revenue / nullif(menu, 0))::DECIMAL(28, 13)::DECIMAL(18, 6) AS product_share,
    (product_revenue / nullif(category, 0))::DECIMAL(28, 13)::DECIMAL(18, 6) AS share_in_category,
    (category / nullif(menu, 0))::DECIMAL(28, 13)::DECIMAL(18, 6) AS category_share,
    rank() OVER (PARTITION BY category_name ORDER BY product_profit DESC) AS profit_rank
FROM weighed
