WITH {{labelled}}
SELECT * FROM labelled WHERE is_target IN ('target', 'control')
