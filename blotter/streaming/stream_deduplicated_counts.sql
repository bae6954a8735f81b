-- uses: classified_messages
SELECT occurred_at::DATE AS incident_date, record ->> 'District' AS district, count(DISTINCT payload) AS reports,
    count(DISTINCT payload) FILTER (lower(record ->> 'Arrest') = 'true') AS arrests
FROM classified_messages
WHERE reason IS NULL AND arrived_at < occurred_at + INTERVAL 365 DAY
GROUP BY ALL
