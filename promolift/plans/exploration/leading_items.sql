SELECT order_id, items[1].name AS name, items[1].quantity AS quantity, items[1].unit_price AS unit_price
FROM food_orders
