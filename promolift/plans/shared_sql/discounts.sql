discounts AS (
    SELECT customer_id, sum(discount_amount) AS discount FROM (SELECT DISTINCT * FROM coupon_redemptions) GROUP BY ALL
)
