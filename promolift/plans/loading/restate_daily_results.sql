WITH {{members}},
{{order_lines}},
winners AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, line_id DESC) = 1
),
versions AS (
    SELECT false AS is_new, customer_id, order_created_at, order_total_amount FROM food_orders
    UNION ALL
    SELECT true, customer_id, order_created_at, order_total_amount FROM food_orders ANTI JOIN winners USING (order_id)
    UNION ALL
    SELECT true, customer_id, order_created_at, order_total_amount FROM winners
)
SELECT {{order_date}} AS order_date, is_target,
    count(*) FILTER (NOT is_new) AS old_orders, count(*) FILTER (is_new) AS new_orders,
    coalesce(sum({{amount_cents}}) FILTER (NOT is_new), 0)::BIGINT AS old_cents,
    coalesce(sum({{amount_cents}}) FILTER (is_new), 0)::BIGINT AS new_cents
FROM versions LEFT JOIN members USING (customer_id)
GROUP BY ALL
HAVING old_orders <> new_orders OR old_cents <> new_cents
