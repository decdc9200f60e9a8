WITH {{current_profiles}}
SELECT customer_id, cents / priced / 100 AS avg_ticket, order_count, last_order_at, activity,
    row_number() OVER (ORDER BY activity = 'Ativo', order_count DESC, customer_id) AS priority
FROM current_profiles
WHERE cents < 4000 * priced
