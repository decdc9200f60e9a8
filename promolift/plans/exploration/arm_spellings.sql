SELECT is_target, count(*) AS assigned FROM ab_assignments GROUP BY is_target
