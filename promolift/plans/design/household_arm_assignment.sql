WITH RECURSIVE {{reachable_accounts}}
SELECT *, (('0x' || md5('next_test:' || group_id)[1:8])::BIGINT % 100)::INT AS hash_bucket,
    ['control', 'control', 'fixed_10', 'fixed_20', 'fixed_30'][1 + hash_bucket // 20] AS arm
FROM (
    SELECT customer_id, min(reached) AS group_id, count(*) AS group_size
    FROM reachable SEMI JOIN consumers USING (customer_id)
    GROUP BY customer_id
)
