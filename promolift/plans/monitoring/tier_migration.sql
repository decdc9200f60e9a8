WITH {{profiles}},
moves AS (
    SELECT is_target, tier AS tier_before, {{tier_of_cents}} AS tier_during, count(*) AS customers
    FROM (SELECT *, spend_cents AS cents FROM member_profiles)
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY is_target, tier_before) AS customer_share FROM moves
