SELECT order_id, customer_id, merchant_id, order_created_at, order_total_amount,
    count(*) OVER (PARTITION BY order_id) AS copies
FROM food_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_created_at DESC NULLS LAST, order_total_amount DESC NULLS LAST, customer_id NULLS LAST,
        merchant_id NULLS LAST
) = 1
