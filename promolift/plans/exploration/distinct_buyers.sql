WITH {{listed_orders}}
SELECT DISTINCT customer_id, is_target FROM listed_orders
