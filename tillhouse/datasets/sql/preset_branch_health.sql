WITH facts AS (
    SELECT business_date, organization_id, is_cancelled, gross_revenue, discount_sum, net_revenue, refund_sum
    FROM fact_orders
    UNION ALL BY NAME SELECT business_date, organization_id, is_late FROM fact_deliveries
    UNION ALL BY NAME SELECT business_date, organization_id, loss_sum FROM fact_losses
), days AS (
    SELECT business_date, organization_id,
        coalesce(organization_name, 'unknown') AS organization_name,
        count(is_cancelled) AS orders_count,
        sum(net_revenue)::DECIMAL(18, 2) AS net_revenue,
        sum(discount_sum)::DECIMAL(18, 2) AS discount_sum,
        sum(refund_sum)::DECIMAL(18, 2) AS refund_sum,
        avg(net_revenue)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_check,
        if(sum(gross_revenue) = 0, 0, sum(discount_sum) / sum(gross_revenue))::DECIMAL(28, 13)::DECIMAL(18, 6)
            AS discount_share,
        avg(is_cancelled::INT)::DECIMAL(28, 13)::DECIMAL(18, 6) AS cancel_rate,
        count(is_late) AS delivery_orders,
        count(*) FILTER (is_late) AS late_orders,
        coalesce(avg(is_late::INT), 0)::DECIMAL(28, 13)::DECIMAL(18, 6) AS late_rate,
        (1 - late_rate)::DECIMAL(18, 6) AS sla_rate,
        coalesce(sum(loss_sum), 0)::DECIMAL(18, 2) AS total_losses
    FROM facts LEFT JOIN dim_organizations USING (organization_id)
    GROUP BY 1, 2, 3
    HAVING orders_count > 0
), scorecard AS (
    SELECT *,
        (total_losses / nullif(net_revenue, 0))::DECIMAL(28, 13)::DECIMAL(18, 6) AS loss_share,
        greatest(0, 100 - 30 * (late_rate + cancel_rate)
            - 20 * (discount_share + if(net_revenue = 0, 0, refund_sum / net_revenue)))::DECIMAL(28, 8)::DECIMAL(18, 2)
            AS health_score
    FROM days
)
SELECT business_date, organization_id, organization_name, orders_count, net_revenue, avg_check,
    discount_sum, discount_share, refund_sum, health_score
FROM scorecard
