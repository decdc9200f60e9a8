WITH {{profiles}},
{{discounts}},
moments AS (
    SELECT activity, tier, count(*) FILTER (customer_id IN (SELECT customer_id FROM consumers)) AS audience,
        {{arm_moments}}
    FROM (
        SELECT *, 0.2 * spend - coalesce(discount, 0) AS value
        FROM profiles LEFT JOIN members USING (customer_id) LEFT JOIN discounts USING (customer_id)
    )
    GROUP BY activity, tier
)
SELECT activity, tier, audience, target_mean - control_mean AS net_per_customer,
    audience * net_per_customer AS net_gain,
    audience * sqrt(target_var / target_n + control_var / control_n) AS std_error
FROM moments
WHERE audience > 0
