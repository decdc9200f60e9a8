states AS (
    SELECT customer_id, first(delivery_address_state ORDER BY order_created_at DESC, delivery_address_state) AS state
    FROM food_orders
    WHERE order_created_at < {{start}} AND delivery_address_state IS NOT NULL
    GROUP BY customer_id
)
