{{members}},
-- Every account or member, with their orders before and during the campaign.
customer_totals AS (
    SELECT customer_id,
        count(*) FILTER (order_created_at < {{start}}) AS earlier_orders,
        coalesce(sum(order_total_amount) FILTER (order_created_at < {{start}}), 0) AS earlier_spend,
        avg(order_total_amount) FILTER (order_created_at < {{start}}) AS earlier_ticket,
        count(order_total_amount) FILTER (order_created_at < {{start}}) AS earlier_priced,
        sum({{amount_cents}}) FILTER (order_created_at < {{start}}) AS earlier_cents,
        count(*) FILTER (strftime({{order_date}}, '%Y-%m') = '2018-11') AS recent_orders,
        count(*) FILTER ({{in_campaign}}) AS order_count,
        count(order_total_amount) FILTER ({{in_campaign}}) AS priced,
        coalesce(sum(order_total_amount) FILTER ({{in_campaign}}), 0) AS spend,
        coalesce(sum({{amount_cents}}) FILTER ({{in_campaign}}), 0) AS spend_cents,
        avg(order_total_amount) FILTER ({{in_campaign}}) AS ticket
    FROM (SELECT customer_id FROM consumers UNION SELECT customer_id FROM members)
    LEFT JOIN food_orders USING (customer_id)
    GROUP BY customer_id
),
profiles AS (
    SELECT *,
        if(recent_orders > 0, 'Ativo', 'Inativo') AS activity,
        CASE WHEN earlier_cents >= 7000 * earlier_priced THEN 'Ouro'
             WHEN earlier_cents >= 4000 * earlier_priced THEN 'Prata'
             WHEN earlier_priced > 0 THEN 'Bronze' END AS tier
    FROM customer_totals
),
member_profiles AS (SELECT * FROM profiles JOIN members USING (customer_id))
