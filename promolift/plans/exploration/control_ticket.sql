WITH {{listed_orders}}
SELECT avg(order_total_amount) AS avg_ticket FROM listed_orders WHERE is_target = 'control'
