SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, district,
    count(*) AS total_crimes,
    floor(count(*) FILTER (arrest) / count(*) * 10000 + 0.5) / 100 AS pct_arrests,
    floor(count(*) FILTER (domestic) / count(*) * 10000 + 0.5) / 100 AS pct_domestic,
    floor(count(*) FILTER (index_code = 'I') / count(*) * 10000 + 0.5) / 100 AS pct_index,
    floor(count(*) FILTER (upper(primary_type) = 'NARCOTICS') / count(*) * 10000 + 0.5) / 100 AS pct_narcotics
FROM (
    SELECT *, occurred_at::DATE - to_days(unnest(range(7))) AS window_start
    FROM incidents LEFT JOIN offense_codes USING (iucr)
    WHERE occurred_at IS NOT NULL
)
GROUP BY window_start, district
