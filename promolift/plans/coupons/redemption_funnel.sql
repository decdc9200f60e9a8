WITH {{coupons}}
SELECT offer_id, channel, count(*) AS sent, count(*) FILTER (was_used) AS used, sent - used AS unused,
    count(DISTINCT customer_id) AS recipients, count(DISTINCT customer_id) FILTER (was_used) AS engaged_recipients,
    used / sent AS engagement_rate
FROM (SELECT *, coupon_id IN (SELECT coupon_id FROM valid_uses) AS was_used FROM coupons)
GROUP BY offer_id, channel
