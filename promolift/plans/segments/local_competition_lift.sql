WITH {{members}},
homes AS (
    SELECT customer_id, is_target, delivery_address_latitude AS lat, delivery_address_longitude AS lon
    FROM member_orders
    WHERE order_created_at < {{start}} AND abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_created_at DESC, lat, lon) = 1
),
sites AS (
    SELECT DISTINCT merchant_id, merchant_latitude AS lat, merchant_longitude AS lon
    FROM food_orders
    WHERE order_created_at < {{start}} AND abs(lat) <= 90 AND abs(lon) <= 180
),
counted AS (
    SELECT customer_id, is_target, count(DISTINCT merchant_id) AS nearby
    FROM homes h LEFT JOIN sites s ON 2 * 6371 * asin(least(1, sqrt(
        sin(radians(s.lat - h.lat) / 2) ^ 2 + cos(radians(h.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - h.lon) / 2) ^ 2
    ))) <= 3
    GROUP BY ALL
),
banded AS (
    SELECT *, coalesce(spent, 0) AS spend, 1 + 4 * (rank() OVER (ORDER BY nearby) - 1) // count(*) OVER () AS band
    FROM counted
    LEFT JOIN (SELECT customer_id, sum(order_total_amount) AS spent FROM food_orders WHERE {{in_campaign}} GROUP BY ALL)
    USING (customer_id)
)
SELECT band::INT AS band, avg(nearby) AS mean_nearby,
    count(*) FILTER (is_target = 'target') AS target_n, count(*) FILTER (is_target = 'control') AS control_n,
    avg(spend) FILTER (is_target = 'target') - avg(spend) FILTER (is_target = 'control') AS lift,
    sqrt(var_samp(spend) FILTER (is_target = 'target') / target_n
        + var_samp(spend) FILTER (is_target = 'control') / control_n) AS std_error
FROM banded
GROUP BY band
