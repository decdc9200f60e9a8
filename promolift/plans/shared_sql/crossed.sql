{{labelled}},
-- All k^3 rows of every customer, written out.
crossed AS (
    SELECT o.order_id, o.customer_id, o.is_target, o.activity, t.tier, l.location, o.order_total_amount
    FROM labelled o
    LEFT JOIN labelled t ON t.customer_id = o.customer_id
    LEFT JOIN labelled l ON l.customer_id = o.customer_id
)
