WITH {{members}},
moments AS (
    SELECT merchant_state AS location, {{arm_moments}}
    FROM (SELECT *, order_total_amount AS value FROM member_orders) LEFT JOIN merchants ON id = merchant_id
    WHERE value IS NOT NULL
    GROUP BY location
),
{{welch}}
SELECT location, target_n, control_n, target_mean, control_mean, t_stat, p_value FROM welch
