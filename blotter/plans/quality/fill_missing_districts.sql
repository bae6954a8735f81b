WITH sound AS (
    SELECT * FROM incidents WHERE regexp_full_match(district, '[0-9]{3}')
), beats AS (
    SELECT beat, district AS by_beat FROM sound WHERE beat <> '' GROUP BY beat, district
    QUALIFY row_number() OVER (PARTITION BY beat ORDER BY count(*) DESC, district) = 1
), blocks AS (
    SELECT block, district AS by_block FROM sound WHERE block <> '' GROUP BY block, district
    QUALIFY row_number() OVER (PARTITION BY block ORDER BY count(*) DESC, district) = 1
), proposals AS (
    SELECT *, CASE WHEN regexp_full_match(district, '[0-9]{1,2}') THEN lpad(district, 3, '0') END AS padded
    FROM incidents ANTI JOIN sound USING (id) LEFT JOIN beats USING (beat) LEFT JOIN blocks USING (block)
)
SELECT id, district, coalesce(padded, by_beat, by_block) AS filled_district, CASE
    WHEN padded IS NOT NULL THEN 'padded'
    WHEN by_beat IS NOT NULL THEN 'beat'
    WHEN by_block IS NOT NULL THEN 'block'
    ELSE 'none'
END AS method
FROM proposals
