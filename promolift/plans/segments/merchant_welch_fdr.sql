WITH {{merchant_moments}},
{{welch}},
scaled AS (
    SELECT *, p_value * count(p_value) OVER () / count(p_value) OVER (ORDER BY p_value NULLS LAST) AS scaled FROM welch
)
SELECT merchant_id, target_n, control_n, target_mean, control_mean, t_stat, dof, p_value,
    min(scaled) OVER (ORDER BY p_value DESC NULLS FIRST) AS q_value
FROM scaled
