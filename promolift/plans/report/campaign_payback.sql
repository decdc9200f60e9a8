WITH {{members}},
-- Summing over members with these weights gives the target mean less the control mean.
contrast AS (
    SELECT customer_id, if(is_target = 'target', 1, -1) / count(*) OVER (PARTITION BY is_target) AS weight FROM members
),
weeks AS (
    SELECT DATE '2018-12-01' + 7 * range::INT AS week_start,
        (SELECT if(count(DISTINCT is_target) = 2, 1, NULL) FROM members) AS defined
    FROM range(13)
),
weekly AS (
    SELECT week_start,
        defined * (
            SELECT coalesce(sum(0.2 * weight * order_total_amount), 0)
            FROM food_orders JOIN contrast USING (customer_id)
            WHERE {{order_date}} - week_start BETWEEN 0 AND 6 AND order_created_at < {{as_of}}
        ) AS extra_margin,
        defined * (
            SELECT coalesce(sum(weight * discount_amount), 0)
            FROM (SELECT DISTINCT * FROM coupon_redemptions) JOIN contrast USING (customer_id)
            WHERE timezone('UTC', used_at)::DATE - week_start BETWEEN 0 AND 6 AND used_at < {{as_of}}
        ) AS extra_discount
    FROM weeks
)
SELECT *, sum(extra_margin - extra_discount) OVER (ORDER BY week_start) AS net_so_far, net_so_far > 0 AS paid_back
FROM weekly
