WITH {{order_lines}},
winners AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT order_id, customer_id, merchant_id, order_created_at, order_total_amount, 'kept' AS outcome
FROM food_orders ANTI JOIN winners USING (order_id)
UNION ALL
SELECT order_id, customer_id, merchant_id, order_created_at, order_total_amount,
    if(order_id IN (SELECT order_id FROM food_orders), 'updated', 'inserted')
FROM winners
