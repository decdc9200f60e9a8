SELECT (row_number() OVER (ORDER BY p, round(abs(t_stat), 6) DESC, activity, tier NULLS LAST, location NULLS LAST))::INT
        AS place,
    activity, tier, location, target_mean, control_mean, t_stat, p AS p_value
FROM (SELECT *, if(p_value < 1e-300, 0, p_value) AS p FROM welch WHERE t_stat IS NOT NULL)
QUALIFY place <= 20
