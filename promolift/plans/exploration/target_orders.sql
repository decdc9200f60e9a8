WITH {{listed_orders}}
SELECT order_id, customer_id, order_total_amount FROM listed_orders WHERE is_target = 'target'
