{{csv_records}},
consumer_lines AS (
    SELECT line_id, received_at, f[1] AS customer_id, f[2] AS language, try_cast(f[3] AS TIMESTAMPTZ) AS created_at,
        lower(f[4]) = 'true' AS active, f[5] AS customer_name, f[6] AS customer_phone_area,
        f[7] AS customer_phone_number
    FROM csv_records
    WHERE dataset = 'consumers' AND len(f) = 7 AND f[1] IS NOT NULL AND (f[3] IS NULL OR created_at IS NOT NULL)
        AND (f[4] IS NULL OR lower(f[4]) IN ('true', 'false'))
)
