WITH {{members}},
buying AS (
    SELECT DISTINCT customer_id, is_target, date_trunc('month', {{order_date}})::DATE AS base_month FROM member_orders
),
counts AS (
    SELECT base_month, {{arm_hits}}
    FROM (SELECT unnest(['2018-10-01', '2018-11-01', '2018-12-01', '2019-01-01']::DATE[]) AS base_month)
    LEFT JOIN (
        SELECT *, EXISTS (
            FROM buying later
            WHERE later.customer_id = b.customer_id AND later.base_month = b.base_month + INTERVAL 1 MONTH
        ) AS hit
        FROM buying b
    ) USING (base_month)
    GROUP BY base_month
),
{{z_test}}
SELECT base_month, target_n AS target_buyers, target_hits AS target_retained, control_n AS control_buyers,
    control_hits AS control_retained, target_rate, control_rate, z_stat, p_value
FROM z_test
