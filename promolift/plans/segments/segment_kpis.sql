WITH {{labelled}}
SELECT activity, tier, location, is_target, {{kpi_figures}} FROM labelled GROUP BY ALL
