WITH {{members}},
counts AS (
    SELECT lower(trim(item.name, ' ')) AS dish,
        coalesce(sum(item.quantity) FILTER (is_target = 'target'), 0)::BIGINT AS target_units,
        coalesce(sum(item.quantity) FILTER (is_target = 'control'), 0)::BIGINT AS control_units,
        count(DISTINCT customer_id) FILTER (is_target = 'target') AS target_hits,
        count(DISTINCT customer_id) FILTER (is_target = 'control') AS control_hits,
        (SELECT count(*) FROM members WHERE is_target = 'target') AS target_n,
        (SELECT count(*) FROM members WHERE is_target = 'control') AS control_n
    FROM (SELECT customer_id, is_target, unnest(items) AS item FROM member_orders WHERE {{in_campaign}})
    WHERE dish <> ''
    GROUP BY dish
),
{{z_test}}
SELECT dish, target_units, control_units, target_hits AS target_buyers, control_hits AS control_buyers, z_stat, p_value
FROM z_test
