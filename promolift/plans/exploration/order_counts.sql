WITH {{listed_orders}}
SELECT count(*) AS joined_rows, count(*) FILTER (is_target = 'target') AS target_rows FROM listed_orders
