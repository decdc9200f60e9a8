WITH {{profiles}},
arms AS (
    SELECT is_target, count(*) AS n, any_value(r) AS r,
        count(*) / nullif(count(*) - 1, 0) * sum((spend - r * priced) ** 2) / sum(priced) ** 2 AS v
    FROM (
        SELECT *, sum(spend) OVER arm / sum(priced) OVER arm AS r FROM member_profiles WHERE priced > 0
        WINDOW arm AS (PARTITION BY is_target)
    )
    GROUP BY is_target
),
tested AS (
    SELECT coalesce(max(n) FILTER (is_target = 'target'), 0) AS target_n,
        coalesce(max(n) FILTER (is_target = 'control'), 0) AS control_n,
        max(r) FILTER (is_target = 'target') AS target_ticket, max(r) FILTER (is_target = 'control') AS control_ticket,
        sqrt(max(v) FILTER (is_target = 'target') + max(v) FILTER (is_target = 'control')) AS std_error,
        (target_ticket - control_ticket) / nullif(std_error, 0) AS z_stat
    FROM arms
)
SELECT *, {{normal_tail}} AS p_value FROM tested
