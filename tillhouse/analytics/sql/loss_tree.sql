WITH nodes AS (
    SELECT (3 - bit_count(grouping(organization_id, loss_type, loss_reason)))::INT AS level,
        organization_id, loss_type, loss_reason,
        count(*) AS events, sum(loss_sum)::DECIMAL(18, 2) AS loss_sum, count(DISTINCT order_id) AS orders_affected
    FROM fact_losses
    GROUP BY ROLLUP (organization_id, loss_type, loss_reason)
), branches AS (
    SELECT organization_id AS branch, sum(net_revenue) AS revenue FROM fact_orders GROUP BY ALL
)
SELECT nodes.*,
    (loss_sum / nullif(if(level = 0, (SELECT sum(revenue) FROM branches), revenue), 0))::DECIMAL(28, 13)::DECIMAL(18, 6)
        AS revenue_share
FROM nodes LEFT JOIN branches ON branch IS NOT DISTINCT FROM organization_id
