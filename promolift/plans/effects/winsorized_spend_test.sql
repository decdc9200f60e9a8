WITH {{profiles}},
capped AS (
    SELECT is_target, spend_cents / 100 AS exact_spend, (
        SELECT spend_cents / 100 FROM member_profiles
        QUALIFY row_number() OVER (ORDER BY spend_cents) = (99 * count(*) OVER () + 99) // 100
    ) AS ceiling
    FROM member_profiles
),
moments AS (
    SELECT max(ceiling) AS cap, count(*) FILTER (exact_spend > ceiling) AS capped_members, {{arm_moments}}
    FROM (SELECT *, least(exact_spend, ceiling) AS value FROM capped)
),
{{welch}}
SELECT cap, capped_members, target_n, control_n, target_mean, control_mean, t_stat, p_value FROM welch
