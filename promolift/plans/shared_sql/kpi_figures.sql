count(DISTINCT customer_id) AS total_customers, sum(order_total_amount) AS total_sales,
avg(order_total_amount) AS avg_ticket, count(order_total_amount) AS priced_orders,
100 * count(order_total_amount) / nullif(count(DISTINCT customer_id), 0) AS orders_per_100_customers
