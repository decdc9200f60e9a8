WITH {{conversion_test}}
SELECT period, target_rate, control_rate, z_stat, p_value FROM z_test
