-- Every account, with its orders to date.
current_totals AS (
    SELECT c.customer_id, count(order_created_at) AS order_count, max(order_created_at) AS last_order_at,
        count(order_total_amount) AS priced, sum({{amount_cents}}) AS cents
    FROM consumers c LEFT JOIN food_orders o ON o.customer_id = c.customer_id AND order_created_at < {{as_of}}
    GROUP BY c.customer_id
),
current_profiles AS (
    SELECT *, {{tier_of_cents}} AS tier,
        if(last_order_at >= TIMESTAMPTZ '2019-01-30 00:00:00+00', 'Ativo', 'Inativo') AS activity
    FROM current_totals
)
