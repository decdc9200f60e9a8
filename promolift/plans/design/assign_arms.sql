SELECT customer_id, (('0x' || md5('next_test:' || customer_id)[1:8])::BIGINT % 100)::INT AS hash_bucket,
    CASE WHEN hash_bucket < 40 THEN 'control' WHEN hash_bucket < 60 THEN 'fixed_10'
         WHEN hash_bucket < 80 THEN 'fixed_20' ELSE 'fixed_30' END AS arm
FROM consumers
