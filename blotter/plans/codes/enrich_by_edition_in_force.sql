-- uses: usable_editions
SELECT id, occurred_at, iucr, valid_from, coalesce(index_code, 'N') AS index_code
FROM (
    SELECT *, (SELECT max(valid_from) FROM usable_editions WHERE valid_from <= occurred_at::DATE) AS valid_from
    FROM incidents
) LEFT JOIN usable_editions USING (valid_from, iucr)
