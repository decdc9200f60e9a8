WITH {{listed_orders}},
counted AS (
    SELECT 'order' AS coupon_per, count(*) AS coupons FROM listed_orders WHERE is_target = 'target'
    UNION ALL
    SELECT 'customer', count(DISTINCT customer_id) FROM listed_orders WHERE is_target = 'target'
),
priced AS (
    SELECT *, (SELECT avg(order_total_amount) FROM listed_orders WHERE is_target = 'control') AS control_avg_ticket
    FROM counted
)
SELECT *, coupons * control_avg_ticket AS revenue, coupons * 10::DOUBLE AS cost, revenue * 0.2 AS profit,
    profit > cost AS viable
FROM priced
