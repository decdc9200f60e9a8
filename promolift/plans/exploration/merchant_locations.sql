SELECT id AS merchant_id, merchant_state AS location FROM merchants
