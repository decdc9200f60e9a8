WITH {{order_lines}}
SELECT * EXCLUDE (line_id, received_at) FROM order_lines
