{{conversion}},
counts AS (
    SELECT period,
        sum(assigned) FILTER (is_target = 'target') AS target_n,
        sum(converted) FILTER (is_target = 'target') AS target_hits,
        sum(assigned) FILTER (is_target = 'control') AS control_n,
        sum(converted) FILTER (is_target = 'control') AS control_hits
    FROM (VALUES ('all'), ('campaign')) periods(period) LEFT JOIN conversion USING (period)
    GROUP BY period
),
{{z_test}}
