-- uses: load_incident_lines
SELECT occurred_at::DATE AS incident_date, district, count(*) AS total_crimes,
    count(*) FILTER (arrest) AS arrests, count(*) FILTER (domestic) AS domestic_crimes,
    count(*) FILTER (index_code = 'I') AS index_crimes,
    count(*) FILTER (upper(primary_type) = 'NARCOTICS') AS narcotics_crimes
FROM (FROM incidents UNION ALL BY NAME FROM load_incident_lines) LEFT JOIN offense_codes USING (iucr)
WHERE occurred_at IS NOT NULL
GROUP BY ALL
