WITH {{profiles}},
fit AS (
    SELECT coalesce(covar_pop(spend, earlier_spend) / nullif(var_pop(earlier_spend), 0), 0) AS theta,
        avg(earlier_spend) AS centre
    FROM member_profiles
),
moments AS (
    SELECT {{arm_moments}},
        avg(spend) FILTER (is_target = 'target') - avg(spend) FILTER (is_target = 'control') AS raw_lift,
        1 - var_pop(value) / nullif(var_pop(spend), 0) AS variance_reduction
    FROM (SELECT *, spend - (SELECT theta * (earlier_spend - centre) FROM fit) AS value FROM member_profiles)
),
{{welch}}
SELECT target_n, control_n, (SELECT theta FROM fit) AS theta, raw_lift, target_mean - control_mean AS adjusted_lift,
    variance_reduction, t_stat, p_value
FROM welch
