WITH {{members}},
counts AS (
    SELECT customer_id, is_target,
        count(*) FILTER ({{in_campaign}}) AS during,
        count(*) FILTER ({{in_campaign}} AND order_id IN (SELECT order_id FROM coupon_redemptions)) AS discounted,
        count(*) FILTER (order_created_at >= {{end}} AND order_created_at < {{as_of}}) AS later
    FROM members LEFT JOIN food_orders USING (customer_id)
    GROUP BY customer_id, is_target
),
recipients AS (
    SELECT * FROM (SELECT DISTINCT offer_id, customer_id FROM coupon_sends) JOIN counts USING (customer_id)
    WHERE is_target = 'target'
),
means AS (
    SELECT offer_id, count(customer_id) AS customers, avg(discounted) AS discounted_orders,
        avg(during - discounted) AS full_price_orders,
        (SELECT avg(during) FROM counts WHERE is_target = 'control') AS control_orders,
        avg(later) - (SELECT avg(later) FROM counts WHERE is_target = 'control') AS after_effect
    FROM coupon_offers LEFT JOIN recipients USING (offer_id)
    GROUP BY offer_id
)
SELECT * EXCLUDE (after_effect),
    (control_orders - full_price_orders) / nullif(discounted_orders, 0) AS cannibalization_rate, after_effect
FROM means
