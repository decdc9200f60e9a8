WITH {{profiles}},
{{earlier_states}},
moments AS (
    SELECT activity, tier, state, {{arm_moments}}
    FROM (SELECT *, spend AS value FROM member_profiles LEFT JOIN states USING (customer_id))
    GROUP BY ALL
),
{{welch}}
SELECT activity, tier, state, target_n, control_n, target_mean, control_mean, t_stat, p_value FROM welch
