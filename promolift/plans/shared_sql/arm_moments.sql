count(value) FILTER (is_target = 'target') AS target_n,
avg(value) FILTER (is_target = 'target') AS target_mean,
var_samp(value) FILTER (is_target = 'target') AS target_var,
count(value) FILTER (is_target = 'control') AS control_n,
avg(value) FILTER (is_target = 'control') AS control_mean,
var_samp(value) FILTER (is_target = 'control') AS control_var
