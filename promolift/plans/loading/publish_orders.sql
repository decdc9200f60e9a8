SELECT * FROM food_orders
