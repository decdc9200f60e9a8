csv_records AS (
    SELECT line_id, received_at, dataset, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ) AS f
    FROM csv_feed
)
