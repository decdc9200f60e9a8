WITH {{consumer_lines}}
SELECT * EXCLUDE (line_id, received_at) FROM consumer_lines
