WITH {{listed_orders}}
SELECT 'state' AS area_level, delivery_address_state AS state, NULL::VARCHAR AS city, is_target, {{kpi_figures}}
FROM listed_orders GROUP BY ALL
UNION ALL
SELECT 'city', delivery_address_state, delivery_address_city, is_target, {{kpi_figures}}
FROM listed_orders GROUP BY ALL
