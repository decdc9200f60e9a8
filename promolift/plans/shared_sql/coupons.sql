coupons AS (
    SELECT *, make_timestamptz(epoch_us(sent_at) + validity_hours * 3600000000) AS expires_at
    FROM (SELECT DISTINCT * FROM coupon_sends) LEFT JOIN coupon_offers USING (offer_id)
),
redemptions AS (SELECT DISTINCT * FROM coupon_redemptions),
valid_uses AS (
    SELECT coupon_id, used_at FROM coupons JOIN redemptions USING (coupon_id)
    WHERE used_at >= sent_at AND used_at < expires_at
)
