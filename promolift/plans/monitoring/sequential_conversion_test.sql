WITH {{members}},
calendar AS (SELECT DATE '2018-12-01' + range::INT AS as_of FROM range(62)),
entries AS (
    SELECT is_target, min({{order_date}}) FILTER ({{in_campaign}}) AS first_day
    FROM members LEFT JOIN food_orders USING (customer_id)
    GROUP BY customer_id, is_target
),
counts AS (
    SELECT as_of, {{arm_hits}} FROM (SELECT *, first_day <= as_of AS hit FROM calendar LEFT JOIN entries ON true)
    GROUP BY as_of
),
ratios AS (
    SELECT as_of, target_hits / nullif(target_n, 0) AS target_rate, control_hits / nullif(control_n, 0) AS control_rate,
        target_rate * (1 - target_rate) / target_n + control_rate * (1 - control_rate) / control_n AS v,
        target_rate - control_rate AS d,
        if(v > 0, sqrt((v + 0.0025) / v) * exp(-0.0025 * d * d / (2 * v * (v + 0.0025))), 1) AS ratio
    FROM counts
)
SELECT as_of, target_rate, control_rate, least(1, min(ratio) OVER (ORDER BY as_of)) AS p_value,
    p_value < 0.05 AS can_stop
FROM ratios
