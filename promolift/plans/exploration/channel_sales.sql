WITH {{listed_orders}}
SELECT origin_platform, is_target, count(order_id) AS order_count, sum(order_total_amount) AS total_sales,
    avg(order_total_amount) AS avg_ticket
FROM listed_orders
GROUP BY ALL
