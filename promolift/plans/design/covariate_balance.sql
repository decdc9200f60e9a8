WITH {{profiles}},
traits AS (
    SELECT is_target, unnest(['order_count', 'spend', 'avg_ticket', 'account_age_days']) AS covariate,
        unnest([earlier_orders, earlier_spend, earlier_ticket, DATE '2018-12-01' - timezone('UTC', created_at)::DATE])
            AS value
    FROM member_profiles LEFT JOIN consumers USING (customer_id)
),
moments AS (
    SELECT covariate, {{arm_moments}}
    FROM (SELECT unnest(['order_count', 'spend', 'avg_ticket', 'account_age_days']) AS covariate)
    LEFT JOIN traits USING (covariate)
    GROUP BY covariate
),
{{welch}}
SELECT covariate, target_n, control_n, target_mean, control_mean,
    (target_mean - control_mean) / sqrt(nullif(target_var + control_var, 0) / 2) AS std_difference, t_stat, p_value
FROM welch
