-- uses: load_incident_lines
WITH winners AS (
    SELECT * EXCLUDE (line_id)
    FROM load_incident_lines
    WHERE id <> ''
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
)
SELECT *, CASE WHEN id IN (SELECT id FROM incidents) THEN 'updated' ELSE 'inserted' END AS outcome FROM winners
UNION ALL
SELECT *, 'kept' FROM incidents ANTI JOIN winners USING (id)
