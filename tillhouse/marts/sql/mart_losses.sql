WITH events AS (
    SELECT l.*, coalesce(o.net_revenue, 0) AS net,
        if(row_number() OVER (PARTITION BY l.business_date, l.organization_id, loss_type, loss_reason, order_id) = 1,
            net, 0) AS net_once
    FROM fact_losses l LEFT JOIN fact_orders o USING (order_id)
)
SELECT business_date, organization_id, loss_type, loss_reason,
    coalesce(organization_name, 'unknown') AS organization_name,
    sum(loss_sum)::DECIMAL(18, 2) AS loss_sum,
    count(DISTINCT order_id) AS orders_affected,
    if(sum(net) = 0, 0, sum(loss_sum) / sum(net))::DECIMAL(28, 13)::DECIMAL(18, 6) AS loss_share,
    if(sum(net_once) = 0, 0, sum(loss_sum) / sum(net_once))::DECIMAL(28, 13)::DECIMAL(18, 6) AS distinct_loss_share
FROM events LEFT JOIN dim_organizations USING (organization_id)
GROUP BY ALL
