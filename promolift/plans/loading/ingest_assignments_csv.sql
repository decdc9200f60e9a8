WITH {{csv_records}}
SELECT f[1] AS customer_id, f[2] AS is_target
FROM csv_records
WHERE dataset = 'ab_assignments' AND len(f) = 2 AND f[1] IS NOT NULL AND f[2] IN ('target', 'control')
