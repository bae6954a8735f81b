-- uses: windowed_messages, load_offense_codes
WITH running AS (
    SELECT window_start, window_end, district, arrived_at, lead(arrived_at) OVER so_far AS next_arrival,
        count(*) OVER so_far AS total_crimes,
        floor(count(*) FILTER (arrest) OVER so_far / total_crimes * 10000 + 0.5) / 100 AS pct_arrests,
        floor(count(*) FILTER (domestic) OVER so_far / total_crimes * 10000 + 0.5) / 100 AS pct_domestic,
        floor(count(*) FILTER (index_code = 'I') OVER so_far / total_crimes * 10000 + 0.5) / 100 AS pct_index,
        floor(count(*) FILTER (upper(primary_type) = 'NARCOTICS') OVER so_far / total_crimes * 10000 + 0.5) / 100
            AS pct_narcotics
    FROM windowed_messages LEFT JOIN load_offense_codes USING (iucr)
    WINDOW so_far AS (PARTITION BY window_start, district ORDER BY arrived_at, message_id ROWS UNBOUNDED PRECEDING)
)
SELECT window_start, window_end, district,
    row_number() OVER (PARTITION BY window_start, district ORDER BY total_crimes) - 1 AS pane_index,
    CASE WHEN arrived_at < window_end THEN 'ON_TIME' ELSE 'LATE' END AS timing,
    greatest(arrived_at, window_end) AS emitted_at, total_crimes, pct_arrests, pct_domestic, pct_index, pct_narcotics
FROM running
WHERE coalesce(next_arrival >= window_end, true) AND window_end <= (SELECT max(arrived_at) FROM incident_messages)
