-- The pooled z-test on each row of "counts".
z_rates AS (
    SELECT *, target_hits / nullif(target_n, 0) AS target_rate, control_hits / nullif(control_n, 0) AS control_rate,
        (target_hits + control_hits) / nullif(target_n + control_n, 0) AS pooled
    FROM counts
),
z_statistics AS (
    SELECT *, (target_rate - control_rate)
        / sqrt(nullif(pooled * (1 - pooled), 0) * (1 / nullif(target_n, 0) + 1 / nullif(control_n, 0))) AS z_stat
    FROM z_rates
),
z_test AS (SELECT *, {{normal_tail}} AS p_value FROM z_statistics)
