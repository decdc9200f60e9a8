accounts AS (
    SELECT customer_id FROM consumers UNION SELECT customer_id FROM food_orders WHERE customer_id IS NOT NULL
),
taxed AS (SELECT DISTINCT customer_id, cpf FROM food_orders WHERE cpf <> '' AND customer_id IS NOT NULL),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM taxed a JOIN taxed b USING (cpf)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM consumers a JOIN consumers b USING (customer_phone_area, customer_phone_number)
    WHERE customer_phone_area <> '' AND customer_phone_number <> ''
),
reachable AS (
    SELECT customer_id, customer_id AS reached FROM accounts
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON one = reached
)
