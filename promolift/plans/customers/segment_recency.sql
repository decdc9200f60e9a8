SELECT c.customer_id, max(order_created_at) AS last_order_at,
    if(last_order_at >= TIMESTAMPTZ '2018-11-01 00:00:00+00', 'Ativo', 'Inativo') AS activity
FROM consumers c LEFT JOIN food_orders o ON o.customer_id = c.customer_id AND order_created_at < {{start}}
GROUP BY c.customer_id
