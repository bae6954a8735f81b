-- uses: edition_entries
SELECT line_id, valid_from, iucr,
    CASE WHEN index_code IS NULL THEN 'too_few_fields' ELSE 'repeated_code' END AS problem
FROM edition_entries
QUALIFY index_code IS NULL OR count(index_code) OVER (PARTITION BY valid_from, iucr) > 1
