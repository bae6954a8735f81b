-- uses: document_words
WITH windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
        unnest(list_transform(range(1, len(words) - 48), lambda place: array_to_string(words[place:place + 49], ' '))) AS run
    FROM document_words
), covered AS (
    SELECT DISTINCT doc_id, start + unnest(range(50)) AS place
    FROM (SELECT * FROM windows QUALIFY min(doc_id) OVER (PARTITION BY run) < doc_id)
), placed AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM document_words
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM document_words LEFT JOIN kept USING (doc_id)
