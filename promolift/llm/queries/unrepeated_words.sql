WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT
        doc_id,
        unnest(words) AS word,
        unnest(range(len(words))) AS place,
        unnest([md5_number(array_to_string(words[i + 1 : i + 35], ' ')) FOR i IN range(len(words) - 34)]) AS passage
    FROM texts
), counted AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM places
), kept AS (
    SELECT * FROM counted QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
), rest AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN rest USING (doc_id)
