WITH {{members}},
buyers AS (
    SELECT offer_id, is_target, count(*) AS near, count(*) FILTER (order_total_amount >= min_order_amount) AS reaching,
        sum(reaching) OVER arm / sum(near) OVER arm AS r
    FROM coupon_offers f JOIN member_orders o
        ON order_total_amount >= min_order_amount - 10 AND order_total_amount < min_order_amount + 10
    WHERE {{in_campaign}} AND (
        is_target = 'control'
        OR EXISTS (FROM coupon_sends s WHERE s.customer_id = o.customer_id AND s.offer_id = f.offer_id)
    )
    GROUP BY offer_id, is_target, customer_id
    WINDOW arm AS (PARTITION BY offer_id, is_target)
),
arms AS (
    SELECT offer_id, is_target, count(*) AS n, any_value(r) AS r,
        count(*) / nullif(count(*) - 1, 0) * sum((reaching - r * near) ** 2) / sum(near) ** 2 AS v
    FROM buyers
    GROUP BY offer_id, is_target
),
tested AS (
    SELECT f.offer_id, min_order_amount, coalesce(t.n, 0) AS target_n, coalesce(c.n, 0) AS control_n,
        t.r AS target_share, c.r AS control_share, (t.r - c.r) / sqrt(nullif(t.v + c.v, 0)) AS z_stat
    FROM coupon_offers f
    LEFT JOIN arms t ON t.offer_id = f.offer_id AND t.is_target = 'target'
    LEFT JOIN arms c ON c.offer_id = f.offer_id AND c.is_target = 'control'
    WHERE min_order_amount > 0
)
SELECT *, {{normal_tail}} AS p_value FROM tested
