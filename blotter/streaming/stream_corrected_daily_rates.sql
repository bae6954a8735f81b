-- uses: stream_upsert_incidents
SELECT occurred_at::DATE AS incident_date, district,
    count(*) AS total_crimes,
    floor(count(*) FILTER (arrest) / count(*) * 10000 + 0.5) / 100 AS pct_arrests,
    floor(count(*) FILTER (domestic) / count(*) * 10000 + 0.5) / 100 AS pct_domestic,
    floor(count(*) FILTER (index_code = 'I') / count(*) * 10000 + 0.5) / 100 AS pct_index,
    floor(count(*) FILTER (upper(primary_type) = 'NARCOTICS') / count(*) * 10000 + 0.5) / 100 AS pct_narcotics
FROM stream_upsert_incidents LEFT JOIN offense_codes USING (iucr)
GROUP BY incident_date, district
