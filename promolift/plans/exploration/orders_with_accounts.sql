WITH {{listed_orders}}
SELECT order_id, customer_id, is_target, language, active FROM listed_orders LEFT JOIN consumers USING (customer_id)
