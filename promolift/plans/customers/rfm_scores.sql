WITH buyers AS (
    SELECT customer_id, (DATE '2019-03-01' - max({{order_date}}))::INT AS recency_days, count(*) AS order_count,
        coalesce(sum({{amount_cents}}), 0) / 100 AS total_spend
    FROM food_orders
    WHERE customer_id IS NOT NULL AND order_created_at < {{as_of}}
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
