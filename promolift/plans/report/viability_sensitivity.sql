WITH {{labelled}},
states AS (
    SELECT location, count(*) FILTER (is_target = 'target') AS coupons,
        avg(order_total_amount) FILTER (is_target = 'control') AS control_avg_ticket
    FROM labelled
    WHERE is_target IN ('target', 'control')
    GROUP BY location
),
scenarios AS (
    SELECT *, unnest([10, 20, 30]) AS margin_percent FROM (SELECT *, unnest([10, 20, 30]) AS coupon_value FROM states)
)
SELECT location, coupon_value, margin_percent, coupons, control_avg_ticket,
    control_avg_ticket * margin_percent / 100 AS break_even_value, coupons * coupon_value::DOUBLE AS cost,
    coupons * break_even_value AS profit, profit > cost AS viable
FROM scenarios
