WITH texts AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id, text, true AS is_item FROM benchmark
    )
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0
), passages AS (
    SELECT
        doc_id, item_id, is_item, n,
        unnest(range(len(words) - n + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + n], ' ') FOR i IN range(len(words) - n + 1)]) AS passage
    FROM texts JOIN lengths ON NOT is_item OR n = least(len(words), 10)
), hits AS (
    SELECT d.doc_id, i.item_id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS place
    FROM passages d JOIN passages i USING (passage)
    WHERE i.is_item AND NOT d.is_item
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
GROUP BY doc_id, n_words
