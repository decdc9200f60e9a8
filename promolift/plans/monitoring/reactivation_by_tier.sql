WITH {{profiles}},
counts AS (
    SELECT tier, {{arm_hits}} FROM (SELECT *, order_count > 0 AS hit FROM member_profiles WHERE recent_orders = 0)
    GROUP BY tier
),
{{z_test}}
SELECT tier, target_n, control_n, target_rate, control_rate, z_stat, p_value FROM z_test
