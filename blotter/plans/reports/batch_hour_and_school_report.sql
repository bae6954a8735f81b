-- uses: load_incident_lines
SELECT 'hour' AS report, hour(occurred_at)::VARCHAR AS label, count(*) AS incidents
FROM load_incident_lines
GROUP BY ALL
UNION ALL
SELECT 'school', CASE WHEN contains(location_description, 'PRIVATE') THEN 'PRIVATE' ELSE 'PUBLIC' END, count(*)
FROM load_incident_lines
WHERE contains(location_description, 'SCHOOL')
GROUP BY ALL
