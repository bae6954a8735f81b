-- uses: classified_lines
SELECT line_id, fields[1] AS id, fields[2] AS case_number, occurred_at, fields[4] AS block, fields[5] AS iucr,
    fields[6] AS primary_type, fields[7] AS description, fields[8] AS location_description,
    lower(fields[9]) = 'true' AS arrest, lower(fields[10]) = 'true' AS domestic, fields[11] AS beat,
    fields[12] AS district, fields[13] AS ward, fields[14] AS community_area, fields[15] AS fbi_code
FROM classified_lines
WHERE reason IS NULL
