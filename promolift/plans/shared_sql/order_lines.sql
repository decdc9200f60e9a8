order_objects AS (
    SELECT line_id, received_at, line::JSON AS doc FROM order_feed WHERE json_valid(line)
),
order_records AS (
    SELECT *, from_json(doc, '{
        "order_id": "VARCHAR", "cpf": "VARCHAR", "customer_id": "VARCHAR", "customer_name": "VARCHAR",
        "delivery_address_city": "VARCHAR", "delivery_address_country": "VARCHAR",
        "delivery_address_district": "VARCHAR", "delivery_address_external_id": "VARCHAR",
        "delivery_address_latitude": "DOUBLE", "delivery_address_longitude": "DOUBLE",
        "delivery_address_state": "VARCHAR", "delivery_address_zip_code": "VARCHAR",
        "items": [{"name": "VARCHAR", "quantity": "INTEGER", "unit_price": "DOUBLE", "note": "VARCHAR"}],
        "merchant_id": "VARCHAR", "merchant_latitude": "DOUBLE", "merchant_longitude": "DOUBLE",
        "merchant_timezone": "VARCHAR", "order_created_at": "TIMESTAMPTZ", "order_scheduled": "BOOLEAN",
        "order_total_amount": "DOUBLE", "origin_platform": "VARCHAR", "order_scheduled_date": "TIMESTAMPTZ"
    }') AS fields
    FROM order_objects
),
-- A value that does not fit its type is written in the line, but null once decoded.
order_lines AS (
    SELECT line_id, received_at, fields.*
    FROM order_records
    WHERE fields.order_id IS NOT NULL AND len(list_filter(
        json_keys(to_json(fields)), lambda name: (doc ->> name) IS NOT NULL AND (to_json(fields) ->> name) IS NULL
    )) = 0
)
