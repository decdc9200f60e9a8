WITH {{csv_records}}
SELECT f[1] AS id, try_cast(f[2] AS TIMESTAMPTZ) AS created_at, lower(f[3]) = 'true' AS enabled,
    try_cast(f[4] AS INT) AS price_range,
    nullif(try_cast(f[5] AS DOUBLE), 'NaN') AS average_ticket,
    nullif(try_cast(f[6] AS DOUBLE), 'NaN') AS delivery_time,
    nullif(try_cast(f[7] AS DOUBLE), 'NaN') AS minimum_order_value,
    f[8] AS merchant_zip_code, f[9] AS merchant_city, f[10] AS merchant_state, f[11] AS merchant_country
FROM csv_records
WHERE dataset = 'merchants' AND len(f) = 11 AND f[1] IS NOT NULL
    AND (f[2] IS NULL OR created_at IS NOT NULL)
    AND (f[3] IS NULL OR lower(f[3]) IN ('true', 'false'))
    AND (f[4] IS NULL OR regexp_full_match(f[4], '[+-]?\d+'))
    AND len(list_filter(f[5:7], lambda text: text IS NOT NULL AND try_cast(text AS DOUBLE) IS NULL)) = 0
