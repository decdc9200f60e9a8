SELECT 'food_orders' AS table_name, count(*) AS row_count, 22 AS column_count FROM food_orders
UNION ALL SELECT 'consumers', count(*), 7 FROM consumers
UNION ALL SELECT 'merchants', count(*), 11 FROM merchants
UNION ALL SELECT 'ab_assignments', count(*), 2 FROM ab_assignments
