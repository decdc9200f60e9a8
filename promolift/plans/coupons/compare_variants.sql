WITH {{profiles}},
{{coupons}},
trials AS (
    SELECT o.offer_id, is_target, spend AS value
    FROM coupon_offers o JOIN member_profiles m
        ON is_target = 'control'
        OR EXISTS (FROM coupons c WHERE c.offer_id = o.offer_id AND c.customer_id = m.customer_id)
),
moments AS (
    SELECT offer_id, kind, amount, {{arm_moments}} FROM coupon_offers LEFT JOIN trials USING (offer_id) GROUP BY ALL
),
{{welch}},
granted AS (
    SELECT offer_id, sum(discount_amount) AS discount
    FROM coupons c JOIN redemptions USING (coupon_id)
    WHERE c.customer_id IN (SELECT customer_id FROM members WHERE is_target = 'target')
    GROUP BY offer_id
),
gains AS (
    SELECT *, target_mean - control_mean AS incremental_revenue,
        coalesce(discount, 0) / nullif(target_n, 0) AS incentive, 0.2 * incremental_revenue - incentive AS net_gain
    FROM welch LEFT JOIN granted USING (offer_id)
)
SELECT offer_id, kind, amount, target_n AS customers, incremental_revenue, incentive, net_gain,
    net_gain - lag(net_gain) OVER (PARTITION BY kind ORDER BY amount, offer_id) AS marginal_gain, t_stat, p_value
FROM gains
