WITH {{members}},
calendar AS (SELECT DATE '2018-12-01' + range::INT AS as_of FROM range(62)),
moments AS (
    SELECT as_of, {{arm_moments}}
    FROM (
        SELECT as_of, is_target, coalesce(sum(order_total_amount), 0) AS value
        FROM calendar LEFT JOIN members m ON true
        LEFT JOIN food_orders o ON o.customer_id = m.customer_id AND {{order_date}} BETWEEN DATE '2018-12-01' AND as_of
        GROUP BY as_of, is_target, m.customer_id
    )
    GROUP BY as_of
),
{{welch}}
SELECT as_of, target_mean, control_mean, target_mean - control_mean AS lift, t_stat, p_value FROM welch
