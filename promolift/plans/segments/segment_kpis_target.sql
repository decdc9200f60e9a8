WITH {{labelled}}
SELECT activity, tier, location, is_target, {{kpi_figures}} FROM labelled WHERE is_target = 'target' GROUP BY ALL
