WITH {{labelled}}
SELECT * EXCLUDE (orders_per_100_customers)
FROM (
    SELECT is_target, grouping(activity, tier, location)::INT AS rolled_up, activity, tier, location, {{kpi_figures}}
    FROM labelled
    WHERE is_target IN ('target', 'control')
    GROUP BY is_target, CUBE (activity, tier, location)
)
