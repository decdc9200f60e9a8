WITH {{listed_orders}}
SELECT order_id, is_target, merchant_id, merchant_city, price_range
FROM listed_orders LEFT JOIN merchants ON id = merchant_id
