SELECT order_id, customer_id, merchant_id, item_index::INT AS item_index, item.name AS item_name, item.quantity,
    item.unit_price, item.quantity * item.unit_price AS line_total
FROM (
    SELECT *, unnest(items) AS item, unnest(if(len(items) > 0, range(len(items)), [NULL])) AS item_index
    FROM food_orders
)
