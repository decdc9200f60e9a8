WITH {{profiles}},
people AS (
    SELECT is_target = 'target' AS treated, spend, EXISTS (
        FROM coupon_redemptions r WHERE r.customer_id = m.customer_id AND used_at >= {{start}} AND used_at < {{end}}
    ) AS used
    FROM member_profiles m
),
effect AS (
    SELECT count(*) FILTER (treated AND used) AS users, count(*) FILTER (treated AND NOT used) AS non_users,
        avg(spend) FILTER (treated AND used) AS user_mean, avg(spend) FILTER (treated AND NOT used) AS non_user_mean,
        avg(spend) FILTER (NOT treated) AS control_mean,
        avg(used::INT) FILTER (treated) - avg(used::INT) FILTER (NOT treated) AS usage_gap,
        avg(spend) FILTER (treated) - control_mean AS assigned_effect,
        assigned_effect / nullif(usage_gap, 0) AS user_effect
    FROM people
),
noise AS (
    SELECT var_samp(r) FILTER (treated) / count(*) FILTER (treated)
        + var_samp(r) FILTER (NOT treated) / count(*) FILTER (NOT treated)
    FROM (SELECT treated, spend - used::INT * (SELECT user_effect FROM effect) AS r FROM people)
)
SELECT *, sqrt((FROM noise)) / abs(usage_gap) AS std_error FROM effect
