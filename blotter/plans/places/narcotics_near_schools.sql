WITH numbered AS (
    SELECT *, block[7:] AS street, block[1:3]::INT AS number
    FROM incidents
    WHERE regexp_full_match(block, '(?s)[0-9]{3}XX .+')
), schools AS (
    SELECT street, number, block, count(*) AS school_incidents
    FROM numbered
    WHERE contains(location_description, 'SCHOOL')
    GROUP BY ALL
)
SELECT id, numbered.block, schools.block AS school_block, abs(numbered.number - schools.number) AS block_distance,
    school_incidents
FROM numbered JOIN schools USING (street)
WHERE upper(primary_type) = 'NARCOTICS' AND block_distance <= 2
QUALIFY row_number() OVER (PARTITION BY id ORDER BY block_distance, schools.number) = 1
