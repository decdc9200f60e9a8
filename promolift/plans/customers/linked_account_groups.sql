WITH RECURSIVE {{reachable_accounts}}
SELECT r.customer_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size,
    count(DISTINCT is_target) FILTER (is_target IN ('target', 'control')) = 2 AS mixed_arms
FROM reachable r LEFT JOIN ab_assignments a ON a.customer_id = reached
GROUP BY r.customer_id
