WITH lines AS (
    SELECT *, ((SELECT max(business_date) FROM fact_order_items) - business_date) // 7 AS week
    FROM fact_order_items
    WHERE product_id IS NOT NULL
), products AS (
    SELECT product_id, sum(net_revenue)::DECIMAL(18, 2) AS net_revenue FROM lines GROUP BY ALL
), weeks AS (
    SELECT product_id, week, coalesce(sum(quantity), 0) AS demand
    FROM (SELECT product_id, unnest(range(12)) AS week FROM products) LEFT JOIN lines USING (product_id, week)
    GROUP BY ALL
), variations AS (
    SELECT product_id, if(sum(demand) > 0, stddev_pop(demand) / avg(demand), NULL) AS demand_variation
    FROM weeks
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER ranking AS revenue_rank, sum(net_revenue) OVER ranking AS running,
        sum(net_revenue) OVER () AS total
    FROM products
    WINDOW ranking AS (ORDER BY net_revenue DESC, product_id)
)
SELECT product_id, net_revenue, revenue_rank,
    (running / nullif(total, 0))::DECIMAL(28, 13)::DECIMAL(18, 6) AS cumulative_share,
    CASE WHEN running - net_revenue < 0.8 * total THEN 'A' WHEN running - net_revenue < 0.95 * total THEN 'B'
        ELSE 'C' END AS abc_class,
    demand_variation,
    CASE WHEN round(demand_variation, 12) <= 0.25 THEN 'X' WHEN round(demand_variation, 12) <= 0.5 THEN 'Y'
        ELSE 'Z' END AS xyz_class
FROM ranked JOIN variations USING (product_id)
