WITH named_lines AS (
    SELECT i.* REPLACE (
        if(i.product_name <> '', i.product_name, coalesce(p.product_name, 'unknown')) AS product_name,
        if(i.category_name <> '', i.category_name, p.category_name) AS category_name
    )
    FROM fact_order_items i LEFT JOIN dim_products p USING (product_id)
), tried_once AS (
    SELECT customer_id, product_id, product_name, sum(quantity) AS quantity, sum(l.net_revenue) AS revenue
    FROM named_lines l JOIN fact_orders USING (order_id)
    WHERE NOT is_modifier AND contains(lower(product_name), 'ролл')
    GROUP BY customer_id, product_id, product_name, category_name
    HAVING count(DISTINCT order_id) = 1
), recent AS (
    SELECT customer_id, count(*) AS orders_in_period, sum(net_revenue)::DECIMAL(18, 2) AS revenue_in_period
    FROM fact_orders
    WHERE business_date > (SELECT max(business_date) FROM fact_orders) - 90
    GROUP BY ALL
), report AS (
    SELECT customer_id,
        if(full_name <> '', full_name, 'Без имени') AS guest_name,
        count(DISTINCT product_id) AS selected_products_count,
        array_to_string(list_sort(list(DISTINCT product_name)), ', ') AS selected_products,
        count(*) AS selected_orders_lifetime,
        sum(quantity)::DECIMAL(18, 3) AS selected_qty_lifetime,
        sum(revenue)::DECIMAL(18, 2) AS selected_revenue_lifetime,
        orders_in_period, revenue_in_period
    FROM tried_once JOIN recent USING (customer_id) LEFT JOIN (
        SELECT customer_id, trim(concat_ws(' ', customer_name, customer_surname), ' ') AS full_name FROM dim_customers
    ) USING (customer_id)
    GROUP BY ALL
)
SELECT customer_id,
    (row_number() OVER (ORDER BY orders_in_period DESC, revenue_in_period DESC, customer_id))::INT AS position,
    * EXCLUDE (customer_id)
FROM report
QUALIFY position <= 500
