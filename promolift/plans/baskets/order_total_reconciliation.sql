WITH priced AS (
    SELECT *, list_transform(items, lambda item: item.quantity * round(item.unit_price * 100)::BIGINT) AS lines
    FROM food_orders
),
gaps AS (
    SELECT merchant_id, if(list_count(lines) = len(lines), {{amount_cents}} - list_sum(lines), NULL) AS gap
    FROM priced
)
SELECT merchant_id, count(*) AS order_count, count(*) - count(gap) AS unverifiable,
    count(*) FILTER (gap = 0) AS matching,
    count(*) FILTER (gap > 0) AS over_items, count(*) FILTER (gap < 0) AS under_items,
    coalesce(sum(gap), 0)::BIGINT AS net_gap_cents, coalesce(max(abs(gap)), 0)::BIGINT AS max_gap_cents
FROM gaps
GROUP BY merchant_id
