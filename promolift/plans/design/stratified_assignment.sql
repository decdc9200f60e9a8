WITH {{current_profiles}}
SELECT customer_id, activity, tier, if(
    row_number() OVER (PARTITION BY activity, tier ORDER BY md5('strata:' || customer_id), customer_id) % 2 = 1,
    'target', 'control'
) AS arm
FROM current_profiles
