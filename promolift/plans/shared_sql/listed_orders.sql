listed_orders AS (SELECT * FROM food_orders LEFT JOIN ab_assignments USING (customer_id))
