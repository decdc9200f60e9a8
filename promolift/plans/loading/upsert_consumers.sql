WITH {{consumer_lines}},
winners AS (
    SELECT * EXCLUDE (line_id, received_at) FROM consumer_lines
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM consumers ANTI JOIN winners USING (customer_id)
UNION ALL
SELECT *, if(customer_id IN (SELECT customer_id FROM consumers), 'updated', 'inserted') FROM winners
