WITH {{coupons}},
placed AS (SELECT order_id, max(order_total_amount) AS highest FROM food_orders GROUP BY order_id)
SELECT redemption_id, r.coupon_id,
    c.coupon_id IS NULL AS unknown_coupon,
    o.order_id IS NULL AS unknown_order,
    (r.customer_id <> c.customer_id) IS TRUE AS wrong_customer,
    (used_at < sent_at) IS TRUE AS too_early,
    (used_at >= expires_at) IS TRUE AS expired,
    (highest < min_order_amount) IS TRUE AS below_minimum,
    EXISTS (
        FROM redemptions other
        WHERE other.coupon_id = r.coupon_id
            AND (other.used_at < r.used_at OR other.used_at = r.used_at AND other.redemption_id < r.redemption_id)
    ) AS reused
FROM redemptions r LEFT JOIN coupons c ON c.coupon_id = r.coupon_id LEFT JOIN placed o ON o.order_id = r.order_id
