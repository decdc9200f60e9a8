WITH {{crossed}},
moments AS (
    SELECT activity, tier, location, {{arm_moments}}
    FROM (SELECT *, order_total_amount AS value FROM crossed) GROUP BY ALL
),
{{welch}}
{{ranking}}
