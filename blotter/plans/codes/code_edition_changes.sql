-- uses: usable_editions
WITH steps AS (
    SELECT valid_from, lag(valid_from) OVER (ORDER BY valid_from) AS replaces
    FROM (SELECT DISTINCT valid_from FROM usable_editions)
    QUALIFY replaces IS NOT NULL
), compared AS (
    SELECT steps.valid_from, iucr,
        max(index_code) FILTER (entry.valid_from = replaces) AS old_index_code,
        max(index_code) FILTER (entry.valid_from = steps.valid_from) AS new_index_code
    FROM steps JOIN usable_editions AS entry ON entry.valid_from IN (steps.valid_from, replaces)
    GROUP BY ALL
)
SELECT valid_from, iucr,
    CASE WHEN old_index_code IS NULL THEN 'added' WHEN new_index_code IS NULL THEN 'removed' ELSE 'reclassified' END
        AS change_type,
    old_index_code, new_index_code, (SELECT count(*) FROM incidents WHERE iucr = compared.iucr) AS incidents
FROM compared
WHERE old_index_code IS DISTINCT FROM new_index_code
