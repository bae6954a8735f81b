SELECT month_start, area_level, area,
    count(*) AS total_crimes,
    floor(count(*) FILTER (arrest) / count(*) * 10000 + 0.5) / 100 AS pct_arrests,
    floor(count(*) FILTER (domestic) / count(*) * 10000 + 0.5) / 100 AS pct_domestic,
    floor(count(*) FILTER (index_code = 'I') / count(*) * 10000 + 0.5) / 100 AS pct_index,
    floor(count(*) FILTER (upper(primary_type) = 'NARCOTICS') / count(*) * 10000 + 0.5) / 100 AS pct_narcotics
FROM (
    SELECT *, date_trunc('month', occurred_at)::DATE AS month_start,
        unnest(['city', 'district', 'beat', 'ward', 'community_area']) AS area_level,
        unnest([NULL, district, beat, ward, community_area]) AS area
    FROM incidents LEFT JOIN offense_codes USING (iucr)
    WHERE occurred_at IS NOT NULL
)
GROUP BY month_start, area_level, area
