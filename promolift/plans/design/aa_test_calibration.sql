WITH {{members}},
amounts AS (SELECT * FROM member_orders WHERE is_target = 'control' AND order_total_amount IS NOT NULL),
observations AS (
    SELECT 'order' AS grain, customer_id, order_total_amount AS value FROM amounts
    UNION ALL SELECT 'customer', customer_id, avg(order_total_amount) FROM amounts GROUP BY customer_id
    UNION ALL SELECT unnest(['order', 'customer']), NULL, NULL
),
moments AS (
    SELECT split_no, grain, {{arm_moments}}
    FROM (
        SELECT *, if(md5(customer_id)[split_no] BETWEEN '0' AND '7', 'target', 'control') AS is_target
        FROM (SELECT *, unnest(range(1, 33))::INT AS split_no FROM observations)
    )
    GROUP BY ALL
),
{{welch}}
SELECT split_no, grain, target_n AS a_n, control_n AS b_n, t_stat, p_value, (p_value < 0.05) IS TRUE AS false_positive
FROM welch
