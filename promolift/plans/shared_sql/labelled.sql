labelled AS (
    SELECT order_id, customer_id, is_target,
        if(active, 'Ativo', 'Inativo') AS activity,
        CASE WHEN order_total_amount >= 70 THEN 'Ouro' WHEN order_total_amount >= 40 THEN 'Prata' ELSE 'Bronze' END
            AS tier,
        merchant_state AS location,
        order_total_amount
    FROM food_orders
    LEFT JOIN ab_assignments USING (customer_id)
    LEFT JOIN consumers USING (customer_id)
    LEFT JOIN merchants ON merchant_id = id
)
