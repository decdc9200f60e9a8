WITH dated AS (
    SELECT customer_id, {{order_date}} AS placed, {{amount_cents}} AS amount
    FROM food_orders
    WHERE customer_id IS NOT NULL AND order_created_at IS NOT NULL
),
-- A segment can change only on the day after an order, or when that order ceases to be recent.
turns AS (SELECT DISTINCT customer_id, placed + unnest([1, 31]) AS day FROM dated),
sums AS (
    SELECT customer_id, day, if(max(placed) >= day - 30, 'Ativo', 'Inativo') AS activity,
        count(amount) AS priced, sum(amount) AS cents
    FROM turns JOIN dated USING (customer_id)
    WHERE placed < day
    GROUP BY customer_id, day
),
starts AS (
    SELECT customer_id, day, activity, tier
    FROM (SELECT *, {{tier_of_cents}} AS tier FROM sums)
    WINDOW history AS (PARTITION BY customer_id ORDER BY day)
    QUALIFY activity IS DISTINCT FROM lag(activity) OVER history OR tier IS DISTINCT FROM lag(tier) OVER history
)
SELECT customer_id, day AS valid_from, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS valid_to, activity, tier
FROM starts
