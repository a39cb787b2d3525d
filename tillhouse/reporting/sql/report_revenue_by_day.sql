SELECT business_date,
    (row_number() OVER (ORDER BY business_date DESC))::INT AS position,
    sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
    count(*) AS orders
FROM fact_orders
GROUP BY business_date
QUALIFY position <= 90
