WITH {{crossed}},
moments AS (
    SELECT activity, tier, location, {{arm_moments}}
    FROM (SELECT *, order_total_amount AS value FROM crossed) GROUP BY ALL
),
{{welch}}
SELECT activity, tier, location, target_n::DECIMAL(38, 0) AS target_n, control_n::DECIMAL(38, 0) AS control_n,
    target_mean, control_mean, t_stat, p_value
FROM welch
