-- uses: document_words
WITH windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest(list_transform(range(1, len(words) - 1), lambda place: array_to_string(words[place:place + 2], ' '))) AS run
    FROM document_words
), covered AS (
    SELECT doc_id, start + unnest(range(3)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated FROM covered GROUP BY doc_id
), split AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    len(words) < 50 OR 100 * coalesce(repeated, 0) > 50 * len(words) AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
