WITH report AS (
    SELECT payment_type, payment_group,
        count(*) AS payments, count(DISTINCT order_id) AS orders, sum(payment_sum)::DECIMAL(18, 2) AS payment_sum
    FROM fact_payments
    GROUP BY ALL
)
SELECT payment_type, payment_group,
    (row_number() OVER (ORDER BY payment_sum DESC, payment_type, payment_group))::INT AS position,
    * EXCLUDE (payment_type, payment_group)
FROM report
QUALIFY position <= 100
