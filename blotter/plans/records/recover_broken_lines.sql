-- uses: classified_lines
WITH ordered AS (
    SELECT *, lead(line_id) OVER (PARTITION BY file_name ORDER BY line_id) AS next_id FROM classified_lines
), halves AS (
    SELECT * FROM ordered WHERE reason IS NOT NULL AND len(string_split(line, '"')) % 2 = 0
), split AS (
    SELECT head.line_id, string_split(array_to_string(list_transform(
        string_split(head.line || ' ' || tail.line, '"'),
        lambda part, place: CASE WHEN place % 2 = 1 THEN replace(part, ',', chr(10)) ELSE part END
    ), '"'), chr(10)) AS fields
    FROM halves AS head JOIN halves AS tail ON tail.line_id = head.next_id
)
SELECT line_id, fields[1] AS id, fields[2] AS case_number,
    try_strptime(upper(fields[3]), '%m/%d/%Y %I:%M:%S %p') AS occurred_at, fields[4] AS block, fields[5] AS iucr,
    fields[6] AS primary_type, fields[7] AS description, fields[8] AS location_description,
    lower(fields[9]) = 'true' AS arrest, lower(fields[10]) = 'true' AS domestic, fields[11] AS beat,
    fields[12] AS district, fields[13] AS ward, fields[14] AS community_area, fields[15] AS fbi_code
FROM split
WHERE len(fields) >= 15 AND year(occurred_at) >= 1
    AND regexp_full_match(fields[3], '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):\d\d?:\d\d? [AaPp][Mm]')
