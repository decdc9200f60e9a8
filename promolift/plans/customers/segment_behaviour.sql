WITH dated AS (
    SELECT *, {{order_date}} AS day FROM food_orders WHERE customer_id IS NOT NULL AND order_created_at < {{as_of}}
),
channels AS (
    SELECT customer_id, first(origin_platform ORDER BY uses DESC, origin_platform) AS channel
    FROM (SELECT customer_id, origin_platform, count(*) AS uses FROM dated GROUP BY ALL)
    WHERE origin_platform IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, count(*) AS order_count, count(DISTINCT day) AS order_days,
    (max(day) - min(day)) / nullif(order_days - 1, 0) AS mean_gap_days,
    (DATE '2019-03-01' - max(day))::INT AS days_since_last, any_value(channel) AS preferred_channel
FROM dated LEFT JOIN channels USING (customer_id)
GROUP BY customer_id
