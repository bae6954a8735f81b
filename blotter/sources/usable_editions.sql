-- uses: edition_entries
-- The entries of the editions that have no short line and no code twice.
SELECT valid_from, iucr, index_code
FROM edition_entries
WHERE valid_from IN (
    SELECT valid_from FROM edition_entries GROUP BY valid_from
    HAVING count(index_code) = count(*) AND count(DISTINCT iucr) = count(*)
)
