WITH {{members}},
months AS (SELECT unnest(['2018-10-01', '2018-12-01', '2019-01-01', '2019-02-01']::DATE[]) AS month_start),
monthly AS (
    SELECT customer_id, date_trunc('month', {{order_date}})::DATE AS month, sum(order_total_amount) AS spend
    FROM food_orders GROUP BY ALL
),
moments AS (
    SELECT month_start, {{arm_moments}}
    FROM (
        SELECT month_start, is_target, coalesce(own.spend, 0) - coalesce(base.spend, 0) AS value
        FROM months LEFT JOIN members m ON true
        LEFT JOIN monthly own ON own.customer_id = m.customer_id AND own.month = month_start
        LEFT JOIN monthly base ON base.customer_id = m.customer_id AND base.month = DATE '2018-11-01'
    )
    GROUP BY month_start
),
{{welch}}
SELECT month_start, target_mean AS target_change, control_mean AS control_change,
    target_mean - control_mean AS effect, t_stat, p_value
FROM welch
