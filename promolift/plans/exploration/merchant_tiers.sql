SELECT id, average_ticket,
    CASE WHEN average_ticket >= 70 THEN 'Ouro' WHEN average_ticket >= 40 THEN 'Prata' ELSE 'Bronze' END AS tier
FROM merchants
