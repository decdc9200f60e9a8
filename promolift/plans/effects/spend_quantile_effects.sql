WITH {{profiles}},
lists AS (
    SELECT quantile_cont(spend, [0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]) FILTER (is_target = 'target') AS targets,
        quantile_cont(spend, [0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]) FILTER (is_target = 'control') AS controls
    FROM member_profiles
)
SELECT *, round(target_spend - control_spend, 4) AS effect
FROM (
    SELECT unnest([10, 25, 50, 75, 90, 95, 99]) AS pct,
        unnest(targets) AS target_spend, unnest(controls) AS control_spend
    FROM lists
)
