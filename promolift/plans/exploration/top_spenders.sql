SELECT customer_id, count(*) AS lifetime_orders, sum({{amount_cents}}) / 100 AS lifetime_spend
FROM food_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
ORDER BY lifetime_spend DESC NULLS LAST, customer_id
LIMIT 20
