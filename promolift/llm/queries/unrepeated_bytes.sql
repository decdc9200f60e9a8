WITH bodies AS (
    SELECT doc_id, encode(coalesce(text, '')) AS body, octet_length(body) AS n_bytes FROM documents
), repeated AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, body, unnest(range(n_bytes - 199)) AS start FROM bodies)
    QUALIFY count(*) OVER (PARTITION BY md5_number(body[start + 1 : start + 200])) > 1
), edges AS (
    -- Each removed span, and the end of the text, with the place at which the kept bytes before it begin.
    SELECT doc_id, start, is_end, lag(start + 200) OVER (PARTITION BY doc_id ORDER BY start) AS covered
    FROM (SELECT *, false AS is_end FROM repeated UNION ALL SELECT doc_id, n_bytes, true FROM bodies)
    QUALIFY is_end OR covered IS NULL OR start > covered
)
SELECT
    doc_id,
    n_bytes,
    (n_bytes - sum(start - coalesce(covered, 0)))::BIGINT AS n_removed,
    count(*) - 1 AS n_spans,
    sha256(unhex(string_agg(hex(body[coalesce(covered, 0) + 1 : start]), '' ORDER BY start))) AS kept_sha256
FROM bodies JOIN edges USING (doc_id)
GROUP BY doc_id, n_bytes
