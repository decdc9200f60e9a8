WITH held AS MATERIALIZED (
    SELECT DISTINCT basket, lower(trim(item.name, ' ')) AS dish
    FROM (SELECT basket, unnest(items) AS item FROM (SELECT items, row_number() OVER () AS basket FROM food_orders))
    WHERE dish <> ''
),
singles AS (
    SELECT basket, dish, [dish] AS dishes,
        count(*) OVER (PARTITION BY dish) / (SELECT count(DISTINCT basket) FROM held) AS expected
    FROM held
),
-- Every subset of every basket, up to four dishes.
subsets AS (
    WITH RECURSIVE grown AS (
        SELECT * FROM singles
        UNION ALL
        SELECT g.basket, s.dish, list_append(g.dishes, s.dish), g.expected * s.expected
        FROM grown g JOIN singles s ON s.basket = g.basket AND s.dish > g.dish
        WHERE len(g.dishes) < 4
    )
    SELECT * FROM grown WHERE len(dishes) > 1
),
counted AS (
    SELECT dishes, count(*) AS baskets, any_value(expected) AS expected, (SELECT count(DISTINCT basket) FROM held) AS n
    FROM subsets GROUP BY dishes
)
SELECT array_to_string(dishes, ' + ') AS bundle, len(dishes)::INT AS dish_count, baskets, baskets / n AS support,
    support / expected AS lift
FROM counted
WHERE baskets >= 5 AND baskets * 5000 >= n
