WITH {{profiles}}
SELECT tier, lift_percent, count(*) AS customers, avg(spend) AS mean_spend, var_samp(spend) AS var_spend,
    2 * 2.801585 ** 2 * var_spend / nullif(mean_spend * lift_percent / 100, 0) ** 2 AS needed_per_arm
FROM (SELECT *, unnest([1, 2, 5, 10]) AS lift_percent FROM member_profiles WHERE is_target = 'control')
GROUP BY tier, lift_percent
