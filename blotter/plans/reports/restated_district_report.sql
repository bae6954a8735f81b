-- uses: load_incident_lines, stream_decode_messages, load_offense_codes
WITH records AS (
    SELECT *, 0 AS precedence FROM incidents
    UNION ALL BY NAME SELECT *, 1 AS precedence FROM load_incident_lines
    UNION ALL BY NAME SELECT *, 2 AS precedence FROM stream_decode_messages
), latest AS (
    SELECT * REPLACE (nullif(district, '') AS district)
    FROM records
    WHERE id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY precedence DESC, line_id DESC, arrived_at DESC, message_id DESC
    ) = 1
)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, district,
    count(*) AS total_crimes,
    floor(count(*) FILTER (arrest) / count(*) * 10000 + 0.5) / 100 AS pct_arrests,
    floor(count(*) FILTER (domestic) / count(*) * 10000 + 0.5) / 100 AS pct_domestic,
    floor(count(*) FILTER (index_code = 'I') / count(*) * 10000 + 0.5) / 100 AS pct_index,
    floor(count(*) FILTER (upper(primary_type) = 'NARCOTICS') / count(*) * 10000 + 0.5) / 100 AS pct_narcotics
FROM (
    SELECT *, occurred_at::DATE - to_days(unnest(range(7))) AS window_start
    FROM latest LEFT JOIN load_offense_codes USING (iucr)
    WHERE occurred_at IS NOT NULL
)
GROUP BY window_start, district
