WITH uses AS (
    SELECT d.*, coalesce(o.gross_revenue, 0) AS gross, coalesce(o.net_revenue, 0) AS net,
        row_number() OVER (
            PARTITION BY d.business_date, d.organization_id, discount_name, discount_type, order_id
        ) = 1 AS is_first_use
    FROM fact_discounts d LEFT JOIN fact_orders o USING (order_id)
), totals AS (
    SELECT business_date, organization_id, discount_name, discount_type,
        coalesce(organization_name, 'unknown') AS organization_name,
        count(*) FILTER (is_first_use) AS orders_count,
        sum(discount_sum)::DECIMAL(18, 2) AS discount_sum,
        sum(if(is_manual, discount_sum, 0))::DECIMAL(18, 2) AS manual_discount_sum,
        count(DISTINCT if(is_manual, order_id, NULL)) AS manual_discount_orders,
        sum(gross)::DECIMAL(18, 2) AS gross_revenue,
        sum(net)::DECIMAL(18, 2) AS net_revenue,
        sum(if(is_first_use, gross, 0))::DECIMAL(18, 2) AS distinct_gross_revenue,
        sum(if(is_first_use, net, 0))::DECIMAL(18, 2) AS distinct_net_revenue
    FROM uses LEFT JOIN dim_organizations USING (organization_id)
    GROUP BY ALL
)
SELECT *,
    (discount_sum / orders_count)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_discount_per_order,
    if(gross_revenue = 0, 0, discount_sum / gross_revenue)::DECIMAL(28, 13)::DECIMAL(18, 6) AS discount_share,
    if(distinct_gross_revenue = 0, 0, discount_sum / distinct_gross_revenue)::DECIMAL(28, 13)::DECIMAL(18, 6)
        AS distinct_discount_share
FROM totals
