WITH {{members}},
sizes AS (
    SELECT if(grouping(signup) = 1, 'all', coalesce(signup, 'unknown')) AS cohort,
        count(*) FILTER (is_target = 'target') AS target_n, count(*) FILTER (is_target = 'control') AS control_n,
        nullif(count(*), 0)::DOUBLE AS n
    FROM (
        SELECT *, year(timezone('UTC', created_at))::VARCHAR AS signup
        FROM members LEFT JOIN consumers USING (customer_id)
    )
    GROUP BY ROLLUP (signup)
),
tested AS (
    SELECT *, (target_n - 0.55 * n) ** 2 / (0.55 * n) + (control_n - 0.45 * n) ** 2 / (0.45 * n) AS chi_square,
        sqrt(chi_square) AS z_stat
    FROM sizes
)
SELECT cohort, target_n, control_n, target_n / n AS target_share, chi_square, {{normal_tail}} AS p_value,
    p_value < 0.001 AS mismatch
FROM tested
