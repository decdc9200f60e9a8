SELECT order_id, customer_id, delivery_address_city, order_total_amount FROM food_orders
