SELECT merchant_id, avg(order_total_amount) AS avg_ticket, 10 / nullif(avg_ticket, 0) * 100 AS coupon_percent,
    avg_ticket * 0.2 > 10 AS covered
FROM food_orders
GROUP BY merchant_id
