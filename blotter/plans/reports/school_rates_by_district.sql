WITH dated AS (
    SELECT *, year(occurred_at)::INT AS calendar_year,
        CASE WHEN contains(location_description, 'PRIVATE') THEN 'PRIVATE' ELSE 'PUBLIC' END AS school_type,
        count(*) OVER (PARTITION BY year(occurred_at), district) AS district_total
    FROM incidents LEFT JOIN offense_codes USING (iucr)
    WHERE occurred_at IS NOT NULL
)
SELECT calendar_year, district, school_type,
    count(*) AS total_crimes,
    floor(count(*) FILTER (arrest) / count(*) * 10000 + 0.5) / 100 AS pct_arrests,
    floor(count(*) FILTER (domestic) / count(*) * 10000 + 0.5) / 100 AS pct_domestic,
    floor(count(*) FILTER (index_code = 'I') / count(*) * 10000 + 0.5) / 100 AS pct_index,
    floor(count(*) FILTER (upper(primary_type) = 'NARCOTICS') / count(*) * 10000 + 0.5) / 100 AS pct_narcotics,
    floor(count(*) / district_total * 10000 + 0.5) / 100 AS pct_of_district
FROM dated
WHERE contains(location_description, 'SCHOOL')
GROUP BY calendar_year, district, school_type, district_total
