WITH {{coupons}},
outcomes AS (
    SELECT offer_id, channel, CASE
        WHEN coupon_id IN (SELECT coupon_id FROM valid_uses) THEN 'used'
        WHEN bool_or(order_created_at < expires_at AND order_total_amount >= min_order_amount) THEN 'passed_over'
        WHEN bool_or(order_created_at < expires_at) THEN 'below_minimum'
        WHEN bool_or(order_created_at < expires_at + INTERVAL 168 HOUR) THEN 'too_late'
        ELSE 'no_order' END AS outcome
    FROM coupons c LEFT JOIN food_orders o ON o.customer_id = c.customer_id AND order_created_at >= sent_at
    WHERE c.customer_id IS NOT NULL AND expires_at IS NOT NULL
    GROUP BY coupon_id, offer_id, channel
)
SELECT offer_id, channel, outcome, count(*) AS coupons,
    count(*) / sum(count(*)) OVER (PARTITION BY offer_id, channel) AS coupon_share
FROM outcomes
GROUP BY offer_id, channel, outcome
