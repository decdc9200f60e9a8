WITH {{members}}
SELECT merchant_id, is_target, count(*) AS n, avg(order_total_amount) AS mean, var_samp(order_total_amount) AS var
FROM member_orders
WHERE {{in_campaign}} AND merchant_id IS NOT NULL AND order_total_amount IS NOT NULL
GROUP BY ALL
