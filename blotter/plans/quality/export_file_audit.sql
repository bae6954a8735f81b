-- uses: classified_lines
SELECT file_name, count(*) AS line_count, count(*) - count(reason) AS accepted, count(reason) AS rejected,
    count(DISTINCT nullif(fields[1], '')) FILTER (reason IS NULL) AS distinct_ids,
    count(*) FILTER (reason IS NULL AND line_id > first_line_id) AS repeated_lines,
    min(occurred_at) FILTER (reason IS NULL) AS first_at, max(occurred_at) FILTER (reason IS NULL) AS last_at
FROM (SELECT *, min(line_id) OVER (PARTITION BY line) AS first_line_id FROM classified_lines)
GROUP BY file_name
