-- uses: load_incident_lines
SELECT hour(occurred_at)::INT AS hour_of_day, count(*) AS incidents,
    count(*) FILTER (location_description LIKE '%SCHOOL%' AND location_description NOT LIKE '%PRIVATE%')
        AS public_school,
    count(*) FILTER (location_description LIKE '%SCHOOL%' AND location_description LIKE '%PRIVATE%') AS private_school
FROM load_incident_lines
GROUP BY ALL
