WITH {{members}},
customers AS (
    SELECT is_target, list(DISTINCT date_trunc('week', {{order_date}})::DATE) AS weeks, list_min(weeks) AS cohort_week
    FROM member_orders
    WHERE {{order_date}} BETWEEN DATE '2018-10-01' AND DATE '2019-02-28'
    GROUP BY customer_id, is_target
)
SELECT is_target, cohort_week, week_offset, count(*) AS cohort_size,
    count(*) FILTER (list_contains(weeks, cohort_week + 7 * week_offset)) AS buyers,
    buyers / cohort_size AS retention_rate
FROM (SELECT *, unnest(range((DATE '2019-02-25' - cohort_week) // 7 + 1))::INT AS week_offset FROM customers)
GROUP BY is_target, cohort_week, week_offset
