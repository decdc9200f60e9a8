SELECT order_id, customer_id, order_total_amount,
    CASE WHEN order_total_amount >= 70 THEN 'Ouro' WHEN order_total_amount >= 40 THEN 'Prata' ELSE 'Bronze' END AS tier
FROM food_orders
