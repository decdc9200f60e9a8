(order_created_at >= {{start}} AND order_created_at < {{end}})
