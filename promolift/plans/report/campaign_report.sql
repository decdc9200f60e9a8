WITH {{ticket_test}},
{{conversion_test}},
money AS (
    SELECT count(*) FILTER (is_target = 'target') AS coupons,
        coupons * avg(order_total_amount) FILTER (is_target = 'control') AS takings
    FROM listed_orders
)
SELECT welch.p_value AS ticket_p_value,
    printf('%.2f%%', target_rate * 100) AS target_conversion,
    printf('%.2f%%', control_rate * 100) AS control_conversion,
    overall.p_value AS conversion_p_value,
    printf('R$%.2f', takings) AS revenue,
    printf('R$%.2f', coupons * 10::DOUBLE) AS cost,
    printf('R$%.2f', takings * 0.2) AS profit,
    takings * 0.2 > coupons * 10 AS viable
FROM welch POSITIONAL JOIN (SELECT * FROM z_test WHERE period = 'all') overall POSITIONAL JOIN money
