WITH {{coupons}}
SELECT coupon_id, c.customer_id, sent_at, order_id, order_created_at AS responded_at,
    (epoch_us(order_created_at) - epoch_us(sent_at)) // 1000000 AS response_seconds
FROM coupons c LEFT JOIN food_orders o
    ON o.customer_id = c.customer_id AND order_created_at >= sent_at AND order_created_at < sent_at + INTERVAL 336 HOUR
QUALIFY row_number() OVER (PARTITION BY coupon_id ORDER BY order_created_at, order_id NULLS LAST) = 1
