WITH {{profiles}},
{{discounts}},
moments AS (
    SELECT tier, {{arm_moments}}, coalesce(sum(discount) FILTER (is_target = 'target'), 0) AS cost
    FROM (SELECT *, spend AS value FROM member_profiles LEFT JOIN discounts USING (customer_id))
    GROUP BY tier
)
SELECT tier, target_n, control_n, (target_mean - control_mean) * target_n AS incremental_revenue,
    0.2 * incremental_revenue AS profit, cost, (profit - cost) / nullif(cost, 0) AS roi, profit > cost AS viable
FROM moments
