WITH named_lines AS (
    SELECT i.* REPLACE (
        if(i.product_name <> '', i.product_name, coalesce(p.product_name, 'unknown')) AS product_name,
        if(i.category_name <> '', i.category_name, p.category_name) AS category_name
    )
    FROM fact_order_items i LEFT JOIN dim_products p USING (product_id)
), report AS (
    SELECT product_name, category_name,
        count(*) AS item_lines,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT customer_id) AS customers,
        sum(quantity)::DECIMAL(18, 3) AS quantity,
        sum(gross_revenue)::DECIMAL(18, 2) AS gross_revenue,
        sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
        sum(discount_sum)::DECIMAL(18, 2) AS discount_sum,
        sum(cost_sum)::DECIMAL(18, 2) AS cost_sum,
        sum(net_revenue - cost_sum)::DECIMAL(18, 2) AS profit_sum,
        (sum(net_revenue) / nullif(sum(quantity), 0))::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_price,
        (sum(net_revenue - cost_sum) / nullif(sum(net_revenue), 0))::DECIMAL(28, 13)::DECIMAL(18, 6) AS margin_rate
    FROM named_lines JOIN (SELECT order_id, customer_id FROM fact_orders) USING (order_id)
    GROUP BY ALL
)
SELECT product_name, category_name,
    (row_number() OVER (ORDER BY net_revenue DESC, product_name, category_name))::INT AS position,
    * EXCLUDE (product_name, category_name)
FROM report
QUALIFY position <= 200
