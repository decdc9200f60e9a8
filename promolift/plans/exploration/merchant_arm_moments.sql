WITH {{merchant_moments}}
SELECT * REPLACE (nullif(target_n, 0) AS target_n, nullif(control_n, 0) AS control_n) FROM moments
