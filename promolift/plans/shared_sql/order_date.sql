timezone('UTC', order_created_at)::DATE
