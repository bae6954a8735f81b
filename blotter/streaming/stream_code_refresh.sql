-- uses: stream_decode_messages, usable_editions
SELECT valid_from, district, count(*) AS total_crimes, count(*) FILTER (index_code = 'I') AS index_crimes,
    count(*) - count(index_code) AS unknown_codes
FROM (
    SELECT *, (SELECT max(valid_from) FROM usable_editions WHERE valid_from <= arrived_at::DATE) AS valid_from
    FROM stream_decode_messages
) LEFT JOIN usable_editions USING (valid_from, iucr)
GROUP BY valid_from, district
