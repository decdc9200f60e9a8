WITH {{coupons}},
delays AS (
    SELECT offer_id, min(epoch_us(order_created_at) - epoch_us(sent_at)) / 3600000000 AS hours
    FROM coupons c LEFT JOIN food_orders o ON o.customer_id = c.customer_id AND order_created_at >= sent_at
    WHERE c.customer_id IS NOT NULL AND offer_id IS NOT NULL AND sent_at IS NOT NULL
    GROUP BY coupon_id, offer_id
)
SELECT offer_id, validity_days, count(*) AS coupons, count(*) FILTER (hours < 24 * validity_days) AS responses,
    responses / coupons AS response_rate, responses / nullif(count(*) FILTER (hours < 24 * 14), 0) AS captured_share,
    median(hours) FILTER (hours < 24 * validity_days) AS median_hours
FROM (SELECT *, unnest(range(1, 15))::INT AS validity_days FROM delays)
GROUP BY offer_id, validity_days
