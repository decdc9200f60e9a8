SELECT delivery_address_state, count(DISTINCT customer_id) AS buyers FROM food_orders GROUP BY ALL
