members AS (
    SELECT customer_id, min(is_target) AS is_target
    FROM ab_assignments
    WHERE customer_id IS NOT NULL AND is_target IN ('target', 'control')
    GROUP BY customer_id
    HAVING count(DISTINCT is_target) = 1
),
member_orders AS (SELECT * FROM food_orders JOIN members USING (customer_id))
