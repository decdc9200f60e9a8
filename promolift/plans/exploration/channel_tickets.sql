WITH {{listed_orders}}
SELECT origin_platform, avg(order_total_amount) FILTER (is_target = 'target') AS target,
    avg(order_total_amount) FILTER (is_target = 'control') AS control
FROM listed_orders
GROUP BY ALL
