{{listed_orders}},
moments AS (
    SELECT {{arm_moments}}
    FROM (SELECT is_target, avg(order_total_amount) AS value FROM listed_orders GROUP BY customer_id, is_target)
),
{{welch}}
