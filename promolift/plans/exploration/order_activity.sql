WITH {{labelled}}
SELECT order_id, customer_id, is_target, activity FROM labelled
