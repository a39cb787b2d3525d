WITH report AS (
    SELECT coalesce(organization_name, 'unknown') AS organization_name,
        count(*) AS orders,
        sum(gross_revenue)::DECIMAL(18, 2) AS gross_revenue,
        sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
        sum(discount_sum)::DECIMAL(18, 2) AS discount_sum,
        sum(refund_sum)::DECIMAL(18, 2) AS refund_sum,
        coalesce(sum(quantity), 0)::DECIMAL(18, 3) AS items_qty,
        avg(net_revenue)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_check,
        (sum(discount_sum) / nullif(sum(gross_revenue), 0))::DECIMAL(28, 13)::DECIMAL(18, 6) AS discount_share
    FROM fact_orders
    LEFT JOIN dim_organizations USING (organization_id)
    LEFT JOIN (SELECT order_id, sum(quantity) AS quantity FROM fact_order_items GROUP BY ALL) USING (order_id)
    GROUP BY ALL
)
SELECT organization_name,
    (row_number() OVER (ORDER BY net_revenue DESC, organization_name))::INT AS position,
    * EXCLUDE (organization_name)
FROM report
QUALIFY position <= 100
