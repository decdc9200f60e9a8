WITH {{labelled}},
moments AS (
    SELECT activity, tier, location, {{arm_moments}}
    FROM (SELECT *, order_total_amount AS value FROM labelled) GROUP BY ALL
),
{{welch}}
SELECT activity, tier, location, target_mean, control_mean, t_stat, p_value FROM welch
WHERE t_stat IS NOT NULL
ORDER BY p_value, activity, tier, location NULLS FIRST
