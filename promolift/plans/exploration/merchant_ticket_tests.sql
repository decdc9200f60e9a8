WITH {{merchant_moments}},
{{welch}}
SELECT merchant_id, t_stat, dof, p_value FROM welch
