SELECT order_id, order_total_amount, order_total_amount * 0.2 AS margin, margin - 10 AS margin_after_coupon
FROM food_orders
