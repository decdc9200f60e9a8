WITH {{weighted}}
SELECT * EXCLUDE (order_id, customer_id) FROM weighted WHERE is_target IN ('target', 'control')
