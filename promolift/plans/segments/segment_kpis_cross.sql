WITH {{crossed}}
SELECT * REPLACE (priced_orders::DECIMAL(38, 0) AS priced_orders)
FROM (SELECT activity, tier, location, is_target, {{kpi_figures}} FROM crossed GROUP BY ALL)
