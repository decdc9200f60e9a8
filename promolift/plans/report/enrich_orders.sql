SELECT o.*, is_target, m.created_at AS merchant_created_at, m.* EXCLUDE (id, created_at),
    language, c.created_at AS consumer_created_at, active, c.customer_name AS consumer_customer_name,
    customer_phone_area, customer_phone_number
FROM food_orders o
LEFT JOIN ab_assignments a ON a.customer_id = o.customer_id
LEFT JOIN consumers c ON c.customer_id = o.customer_id
LEFT JOIN merchants m ON m.id = o.merchant_id
