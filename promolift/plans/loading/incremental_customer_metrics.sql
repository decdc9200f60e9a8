SELECT customer_id, count(order_id) AS order_count, count(order_total_amount) AS priced_orders,
    sum(order_total_amount) AS total_spend, avg(order_total_amount) AS avg_ticket,
    min(order_created_at) AS first_order_at, max(order_created_at) AS last_order_at
FROM food_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
