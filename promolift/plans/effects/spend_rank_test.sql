WITH {{profiles}},
ranked AS (
    SELECT is_target = 'target' AS treated, count(*) OVER (PARTITION BY spend_cents) AS tied,
        rank() OVER upward + (tied - 1) / 2 AS midrank,
        count(*) FILTER (treated) OVER upward / nullif(count(*) FILTER (treated) OVER (), 0)
            - count(*) FILTER (NOT treated) OVER upward / nullif(count(*) FILTER (NOT treated) OVER (), 0) AS gap
    FROM member_profiles
    WINDOW upward AS (ORDER BY spend_cents)
),
sums AS (
    SELECT count(*) FILTER (treated) AS target_n, count(*) FILTER (NOT treated) AS control_n, count(*) AS n,
        nullif(target_n * control_n, 0) AS pairs, sum(tied * tied - 1) AS ties, max(abs(gap)) AS ks_distance,
        if(pairs > 0, sum(midrank) FILTER (treated) - target_n * (target_n + 1) / 2, NULL) AS u_stat
    FROM ranked
),
tested AS (
    SELECT *, (u_stat - pairs / 2) / sqrt(pairs / 12 * nullif(n + 1 - ties / (n * (n - 1)), 0)) AS z_stat FROM sums
)
SELECT target_n, control_n, u_stat, u_stat / pairs AS win_rate, z_stat, {{normal_tail}} AS p_value, ks_distance
FROM tested
