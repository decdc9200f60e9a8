WITH {{weighted}}
SELECT * FROM weighted
