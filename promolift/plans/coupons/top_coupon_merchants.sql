WITH venues AS (SELECT order_id, min(merchant_id) AS merchant_id FROM food_orders GROUP BY order_id),
totals AS (
    SELECT merchant_id, merchant_state AS location, count(*) AS redemptions, count(DISTINCT customer_id) AS redeemers,
        coalesce(sum(round(discount_amount * 100)::BIGINT), 0)::BIGINT AS discount_cents
    FROM (SELECT DISTINCT * FROM coupon_redemptions)
    JOIN venues USING (order_id)
    LEFT JOIN merchants ON id = merchant_id
    WHERE merchant_id IS NOT NULL
    GROUP BY ALL
)
SELECT merchant_id, location,
    (row_number() OVER (PARTITION BY location ORDER BY discount_cents DESC, merchant_id))::INT AS place,
    redemptions, redeemers, discount_cents,
    discount_cents / nullif(sum(discount_cents) OVER (PARTITION BY location), 0) AS location_share
FROM totals
QUALIFY place <= 10
