WITH {{profiles}},
indicators AS (
    SELECT is_target, unnest(['converted', 'repeat_buyer', 'order_count', 'spend', 'avg_ticket']) AS metric,
        unnest([(order_count >= 1)::INT, (order_count >= 2)::INT, order_count, spend, ticket]) AS value
    FROM member_profiles
),
moments AS (
    SELECT metric, {{arm_moments}}
    FROM (SELECT unnest(['converted', 'repeat_buyer', 'order_count', 'spend', 'avg_ticket']) AS metric)
    LEFT JOIN indicators USING (metric)
    GROUP BY metric
),
{{welch}}
SELECT metric, target_n, control_n, target_mean, control_mean,
    target_mean / nullif(control_mean, 0) - 1 AS relative_lift, t_stat, dof, p_value
FROM welch
