SELECT origin_platform, count(*) AS order_count, count(order_total_amount) AS priced, count(customer_id) AS identified
FROM food_orders
GROUP BY ALL
