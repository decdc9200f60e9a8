SELECT customer_id, order_count, cents / priced / 100 AS avg_ticket, {{tier_of_cents}} AS tier, last_order_at,
    last_merchant_id
FROM (
    SELECT customer_id, count(*) AS order_count, count(order_total_amount) AS priced, sum({{amount_cents}}) AS cents,
        max(order_created_at) AS last_order_at,
        first(merchant_id ORDER BY order_created_at DESC, merchant_id NULLS LAST) AS last_merchant_id
    FROM food_orders
    WHERE customer_id IS NOT NULL AND order_created_at IS NOT NULL
    GROUP BY customer_id
)
