SELECT customer_id, if(active, 'Ativo', 'Inativo') AS activity FROM consumers
