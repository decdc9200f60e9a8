WITH {{profiles}}
SELECT customer_id, earlier_priced AS priced_orders, earlier_cents / earlier_priced / 100 AS avg_ticket, tier
FROM profiles SEMI JOIN consumers USING (customer_id)
