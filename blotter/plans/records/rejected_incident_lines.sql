-- uses: classified_lines
SELECT line_id, file_name, reason, len(fields)::INT AS field_count, line
FROM classified_lines
WHERE reason IS NOT NULL
