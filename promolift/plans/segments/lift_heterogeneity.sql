WITH {{profiles}},
{{earlier_states}},
moments AS (
    SELECT segmentation, segment, {{arm_moments}}
    FROM (
        SELECT is_target, spend AS value, unnest(['activity', 'tier', 'state']) AS segmentation,
            unnest([activity, tier, state]) AS segment
        FROM member_profiles LEFT JOIN states USING (customer_id)
    )
    GROUP BY ALL
),
lifts AS (
    SELECT segmentation, target_mean - control_mean AS lift, target_var / target_n + control_var / control_n AS noise,
        sum(lift / noise) OVER peers / sum(1 / noise) OVER peers AS common
    FROM moments
    WHERE noise > 0
    WINDOW peers AS (PARTITION BY segmentation)
),
tested AS (
    SELECT segmentation, count(lift) AS segments, any_value(common) AS common_lift,
        if(segments > 1, sum((lift - common) ** 2 / noise), NULL) AS q_stat, if(segments > 1, segments - 1, NULL) AS dof
    FROM (SELECT unnest(['activity', 'tier', 'state']) AS segmentation) LEFT JOIN lifts USING (segmentation)
    GROUP BY segmentation
)
SELECT * EXCLUDE (dof), if(q_stat <= dof, 0, 1 - dof / q_stat) AS real_share,
    list_sum(list_transform({{quadrature}}, lambda node: node.w / 2 * exp(
        (dof / 2 - 1) * ln((q_stat + node.x) / 2) - (q_stat + node.x) / 2 - lgamma(dof / 2)
    ))) AS p_value
FROM tested
