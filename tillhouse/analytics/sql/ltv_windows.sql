WITH first_orders AS (
    SELECT customer_id, business_date AS first_date, order_source AS source, organization_id AS branch,
        (SELECT max(business_date) FROM fact_orders) - business_date AS tenure
    FROM fact_orders
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY business_date, coalesce(closed_at, opened_at, updated_at), order_id
    ) = 1
), customers AS (
    SELECT customer_id, source, branch, tenure, sum(net_revenue) AS total,
        sum(net_revenue) FILTER (business_date - first_date <= 30) AS first_30,
        sum(net_revenue) FILTER (business_date - first_date <= 60) AS first_60,
        sum(net_revenue) FILTER (business_date - first_date <= 90) AS first_90
    FROM first_orders JOIN fact_orders USING (customer_id)
    GROUP BY ALL
)
SELECT group_kind, group_value, count(*) AS customers,
    avg(total)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_ltv,
    (avg(first_30) FILTER (tenure >= 30))::DECIMAL(28, 8)::DECIMAL(18, 2) AS ltv_30d,
    (avg(first_60) FILTER (tenure >= 60))::DECIMAL(28, 8)::DECIMAL(18, 2) AS ltv_60d,
    (avg(first_90) FILTER (tenure >= 90))::DECIMAL(28, 8)::DECIMAL(18, 2) AS ltv_90d
FROM (SELECT *, unnest(['source', 'branch']) AS group_kind, unnest([source, branch]) AS group_value FROM customers)
GROUP BY ALL
