conversion AS (
    SELECT period, is_target, count(*) AS assigned,
        count(DISTINCT customer_id) FILTER (bought AND is_target IS NOT NULL) AS converted
    FROM (
        SELECT *, 'all' AS period, customer_id IN (SELECT customer_id FROM food_orders) AS bought FROM ab_assignments
        UNION ALL
        SELECT *, 'campaign', customer_id IN (SELECT customer_id FROM food_orders WHERE {{in_campaign}})
        FROM ab_assignments
    )
    GROUP BY ALL
)
