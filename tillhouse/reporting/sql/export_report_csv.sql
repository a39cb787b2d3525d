WITH named_lines AS (
    SELECT i.* REPLACE (
        if(i.product_name <> '', i.product_name, coalesce(p.product_name, 'unknown')) AS product_name,
        if(i.category_name <> '', i.category_name, p.category_name) AS category_name
    )
    FROM fact_order_items i LEFT JOIN dim_products p USING (product_id)
), report AS (
    SELECT date_trunc('month', business_date)::DATE AS month_start, organization_name, product_name,
        sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
        sum(quantity)::DECIMAL(18, 3) AS quantity,
        count(DISTINCT order_id) AS orders
    FROM named_lines LEFT JOIN dim_organizations USING (organization_id) SEMI JOIN fact_orders USING (order_id)
    GROUP BY ALL
    ORDER BY 4 DESC, 1, 2 NULLS LAST, 3
    LIMIT 10000
)
SELECT * REPLACE (nullif(organization_name, '') AS organization_name, nullif(product_name, '') AS product_name)
FROM report
