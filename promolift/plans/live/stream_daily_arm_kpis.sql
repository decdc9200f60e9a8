WITH {{members}}
SELECT {{order_date}} AS order_date, is_target, count(*) AS order_count, count(DISTINCT customer_id) AS buyers,
    sum(order_total_amount) AS total_sales, avg(order_total_amount) AS avg_ticket
FROM food_orders LEFT JOIN members USING (customer_id)
WHERE order_created_at IS NOT NULL
GROUP BY ALL
