WITH {{members}},
entrants AS (
    SELECT customer_id, is_target, min({{order_date}}) AS entered FROM member_orders WHERE {{in_campaign}} GROUP BY ALL
),
spells AS (
    SELECT is_target,
        min({{order_date}}) FILTER ({{order_date}} > entered AND order_created_at < {{as_of}}) AS returned,
        (coalesce(returned, DATE '2019-02-28') - entered)::INT AS elapsed_days
    FROM entrants JOIN food_orders USING (customer_id)
    GROUP BY customer_id, is_target, entered
),
steps AS (
    SELECT is_target, elapsed_days,
        (sum(count(*)) OVER (PARTITION BY is_target ORDER BY elapsed_days DESC))::BIGINT AS at_risk,
        count(returned) AS repurchases, count(*) - count(returned) AS censored
    FROM spells
    GROUP BY is_target, elapsed_days
)
SELECT *, product(1 - repurchases / at_risk) OVER (PARTITION BY is_target ORDER BY elapsed_days) AS survival FROM steps
