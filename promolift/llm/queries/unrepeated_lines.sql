WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), pairs AS (
    SELECT *, lead(content) OVER onward AS next_content, lead(number) OVER onward AS next_number
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines)
    WHERE content <> ''
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM pairs
    WHERE next_content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content, next_content ORDER BY doc_id, number) > 1
), deleted AS (
    SELECT doc_id, number, true AS counts FROM pairs
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
    UNION ALL
    SELECT doc_id, blank, false FROM later, unnest(range(number + 1, next_number)) AS numbers(blank)
), rest AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (counts IS NULL), '') AS text,
        count(*) FILTER (counts) AS removed
    FROM lines LEFT JOIN deleted USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, rest.text, coalesce(removed, 0) AS n_lines_removed
FROM documents LEFT JOIN rest USING (doc_id)
