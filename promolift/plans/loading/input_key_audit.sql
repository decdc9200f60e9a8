WITH checks AS (
    SELECT 'food_orders' AS table_name, count(*) AS total_rows, MAP {
        'null_key': count(*) - count(order_id),
        'repeated_key': count(order_id) - count(DISTINCT order_id),
        'null_customer': count(*) - count(customer_id),
        'unknown_customer': count(customer_id) - count(*) FILTER (customer_id IN (SELECT customer_id FROM consumers)),
        'unassigned_customer':
            count(customer_id) - count(*) FILTER (customer_id IN (SELECT customer_id FROM ab_assignments)),
        'unknown_merchant': count(*) - count(*) FILTER (merchant_id IN (SELECT id FROM merchants)),
        'null_time': count(*) - count(order_created_at),
        'bad_amount': count(*) - count(*) FILTER (order_total_amount > 0)
    } AS found
    FROM food_orders
    UNION ALL
    SELECT 'consumers', count(*), MAP {
        'null_key': count(*) - count(customer_id), 'repeated_key': count(customer_id) - count(DISTINCT customer_id)
    }
    FROM consumers
    UNION ALL
    SELECT 'merchants', count(*), MAP {'null_key': count(*) - count(id), 'repeated_key': count(id) - count(DISTINCT id)}
    FROM merchants
    UNION ALL
    SELECT 'ab_assignments', count(*), MAP {
        'null_key': count(*) - count(customer_id),
        'repeated_key': count(customer_id) - count(DISTINCT customer_id),
        'bad_arm': count(*) - count(*) FILTER (is_target IN ('target', 'control')),
        'both_arms': count(*) FILTER (
            customer_id IN (SELECT customer_id FROM ab_assignments WHERE is_target = 'target')
            AND customer_id IN (SELECT customer_id FROM ab_assignments WHERE is_target = 'control')
        )
    }
    FROM ab_assignments
)
SELECT table_name, unnest(map_keys(found)) AS check_name, unnest(map_values(found)) AS bad_rows, total_rows FROM checks
