count(*) FILTER (is_target = 'target') AS target_n, count(*) FILTER (is_target = 'target' AND hit) AS target_hits,
count(*) FILTER (is_target = 'control') AS control_n, count(*) FILTER (is_target = 'control' AND hit) AS control_hits
