WITH {{ticket_test}}
SELECT * FROM welch
