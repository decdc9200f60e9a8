WITH {{merchant_moments}}
SELECT merchant_id, abs(target_mean - control_mean) AS gap_size,
    sqrt(target_var / target_n + control_var / control_n) AS std_error
FROM moments
