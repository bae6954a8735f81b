-- uses: load_offense_codes
WITH judged AS (
    SELECT year(occurred_at)::INT AS calendar_year, district,
        coalesce(iucr IN (SELECT iucr FROM offense_codes WHERE index_code = 'I'), false) AS was_index,
        coalesce(iucr IN (SELECT iucr FROM load_offense_codes WHERE index_code = 'I'), false) AS is_index
    FROM incidents
    WHERE occurred_at IS NOT NULL
)
SELECT calendar_year, district, count(*) AS total_crimes,
    count(*) FILTER (is_index AND NOT was_index) AS gained, count(*) FILTER (was_index AND NOT is_index) AS lost,
    floor(count(*) FILTER (was_index) / count(*) * 10000 + 0.5) / 100 AS pct_index_before,
    floor(count(*) FILTER (is_index) / count(*) * 10000 + 0.5) / 100 AS pct_index_after
FROM judged
GROUP BY calendar_year, district
