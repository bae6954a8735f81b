WITH dated AS (
    SELECT date_trunc('month', occurred_at)::DATE AS month_start, upper(primary_type) AS primary_type, block, beat, district
    FROM incidents WHERE occurred_at IS NOT NULL
), blocks AS (
    SELECT *, coalesce(block <> '', false) AND count(*) OVER (PARTITION BY month_start, primary_type, block) >= 5 AS by_block
    FROM dated
), beats AS (
    SELECT *, coalesce(beat <> '', false) AND count(*) OVER (PARTITION BY month_start, primary_type, beat) >= 5 AS by_beat
    FROM blocks WHERE NOT by_block
), districts AS (
    SELECT *, coalesce(district <> '', false)
        AND count(*) OVER (PARTITION BY month_start, primary_type, district) >= 5 AS by_district
    FROM beats WHERE NOT by_beat
), placed AS (
    SELECT month_start, primary_type, 'block' AS area_level, block AS area FROM blocks WHERE by_block
    UNION ALL SELECT month_start, primary_type, 'beat', beat FROM beats WHERE by_beat
    UNION ALL SELECT month_start, primary_type, 'district', district FROM districts WHERE by_district
    UNION ALL SELECT month_start, primary_type, 'city', NULL FROM districts WHERE NOT by_district
)
SELECT month_start, primary_type, area_level, area, count(*) AS incidents
FROM placed GROUP BY month_start, primary_type, area_level, area HAVING count(*) >= 5
