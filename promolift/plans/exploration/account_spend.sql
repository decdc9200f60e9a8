SELECT c.customer_id, count(o.customer_id) AS lifetime_orders, coalesce(sum(order_total_amount), 0) AS lifetime_spend
FROM consumers c LEFT JOIN food_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id
