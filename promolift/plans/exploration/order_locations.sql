SELECT order_id, customer_id, merchant_state AS location FROM food_orders LEFT JOIN merchants ON id = merchant_id
