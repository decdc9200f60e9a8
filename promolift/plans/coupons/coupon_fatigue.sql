WITH {{coupons}},
counted AS (SELECT * FROM coupons WHERE customer_id IS NOT NULL AND expires_at IS NOT NULL),
described AS (
    SELECT coupon_id IN (SELECT coupon_id FROM valid_uses) AS was_used,
        least(4, (SELECT count(*) FROM counted e WHERE e.customer_id = c.customer_id AND e.sent_at < c.sent_at))::INT
            AS earlier_coupons,
        EXISTS (
            FROM counted e JOIN valid_uses USING (coupon_id) WHERE e.customer_id = c.customer_id AND used_at < c.sent_at
        ) AS used_one_before
    FROM counted c
)
SELECT earlier_coupons, used_one_before, count(*) AS sent, count(*) FILTER (was_used) AS used,
    used / sent AS engagement_rate
FROM described
GROUP BY earlier_coupons, used_one_before
