SELECT merchant_id, avg(order_total_amount) AS real_ticket, average_ticket
FROM food_orders LEFT JOIN merchants ON id = merchant_id
GROUP BY ALL
