WITH days AS (
    SELECT business_date, organization_id,
        (sum(discount_sum) / sum(gross_revenue))::DECIMAL(28, 13)::DECIMAL(18, 6) AS discount_share
    FROM fact_orders
    GROUP BY ALL
    HAVING sum(gross_revenue) > 0
), scored AS (
    SELECT d.*, count(b.discount_share) AS baseline_days, avg(b.discount_share) AS baseline_mean,
        CASE WHEN count(b.discount_share) >= 7 AND stddev_samp(b.discount_share) >= 0.001
            THEN round((d.discount_share - avg(b.discount_share)) / stddev_samp(b.discount_share), 4) END AS z_score
    FROM days d LEFT JOIN days b
        ON b.organization_id IS NOT DISTINCT FROM d.organization_id
        AND d.business_date - b.business_date BETWEEN 1 AND 28
    GROUP BY d.business_date, d.organization_id, d.discount_share
)
SELECT *, (z_score > 3) IS TRUE AS is_outlier FROM scored
