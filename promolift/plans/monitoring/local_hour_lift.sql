WITH {{members}},
localised AS (
    SELECT is_target, timezone(zones.name, order_created_at) AS wall_clock
    FROM member_orders LEFT JOIN pg_timezone_names() zones ON zones.name = merchant_timezone
    WHERE {{in_campaign}}
),
slots AS (
    SELECT isodow(wall_clock)::INT AS local_weekday, hour(wall_clock)::INT AS local_hour,
        count(*) FILTER (is_target = 'target') AS target_orders,
        count(*) FILTER (is_target = 'control') AS control_orders
    FROM localised
    GROUP BY ALL
)
SELECT *, 1000 * (
    target_orders / (SELECT nullif(count(*), 0) FROM members WHERE is_target = 'target')
    - control_orders / (SELECT nullif(count(*), 0) FROM members WHERE is_target = 'control')
) AS lift_per_1000
FROM slots
