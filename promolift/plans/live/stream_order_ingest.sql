WITH {{order_lines}}
SELECT order_id, customer_id, order_created_at, order_total_amount, count(*) OVER same_order AS line_count,
    min(received_at) OVER same_order AS first_received_at,
    (first_received_at > order_created_at + INTERVAL 24 HOUR) IS TRUE AS late
FROM order_lines
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, line_id DESC) = 1
