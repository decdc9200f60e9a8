WITH {{coupons}}
SELECT coupon_id, customer_id, offer_id, expires_at, count(used_at) AS uses, min(used_at) AS first_used_at
FROM coupons LEFT JOIN valid_uses USING (coupon_id)
WHERE expires_at IS NOT NULL
GROUP BY ALL
