-- Every document without the lines that stand earlier too. A line carries the blank ones before it.
WITH split AS (
    SELECT doc_id, text,
        regexp_extract_all(coalesce(text, ''), '[\x20\x09-\x0D]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM documents
), placed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (SELECT doc_id, unnest(range(len(lines))) AS place, unnest(lines) AS line FROM split)
), covered AS (
    SELECT doc_id, place
    FROM placed
    QUALIFY row_number() OVER (PARTITION BY trimmed ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(line, '' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(lines) AS n_lines, len(lines) - coalesce(n_kept, 0) AS n_removed_lines,
    CASE WHEN n_removed_lines = 0 THEN text ELSE regexp_replace(coalesce(kept_text, ''), '^[\x20\x09-\x0D]*\n', '') END AS text
FROM split LEFT JOIN kept USING (doc_id)
