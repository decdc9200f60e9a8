{{labelled}},
label_pairs AS (
    SELECT customer_id, t.activity, t.tier, l.location, count(*) AS pairs
    FROM labelled t JOIN labelled l USING (customer_id)
    GROUP BY ALL
),
weighted AS (
    SELECT order_id, customer_id, is_target, coalesce(activity, 'Inativo') AS activity, tier, location,
        order_total_amount, (coalesce(copies, 1) * coalesce(pairs, 1))::DOUBLE AS weight
    FROM food_orders
    LEFT JOIN (SELECT customer_id, is_target, count(*) AS copies FROM ab_assignments GROUP BY ALL) USING (customer_id)
    LEFT JOIN label_pairs USING (customer_id)
)
