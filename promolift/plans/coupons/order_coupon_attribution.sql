WITH {{coupons}},
covered AS (
    SELECT order_id, o.customer_id, order_created_at, coupon_id, offer_id
    FROM (SELECT *, row_number() OVER () AS order_row FROM food_orders) o
    LEFT JOIN coupons c
        ON c.customer_id = o.customer_id AND order_created_at >= sent_at AND order_created_at < expires_at
    QUALIFY row_number() OVER (PARTITION BY order_row ORDER BY sent_at DESC, coupon_id DESC) = 1
)
SELECT *, EXISTS (FROM redemptions r WHERE r.coupon_id = c.coupon_id AND r.order_id = c.order_id) AS redeemed
FROM covered c
