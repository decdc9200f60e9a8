{{members}},
moments AS (
    SELECT merchant_id, {{arm_moments}}
    FROM (SELECT *, order_total_amount AS value FROM member_orders)
    WHERE {{in_campaign}} AND merchant_id IS NOT NULL AND value IS NOT NULL
    GROUP BY merchant_id
)
