round(order_total_amount * 100)::BIGINT
