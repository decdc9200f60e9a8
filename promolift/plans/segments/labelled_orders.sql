WITH {{labelled}}
SELECT * FROM labelled
