-- uses: classified_lines
WITH latest AS (
    SELECT fields FROM classified_lines
    WHERE reason IS NULL AND fields[1] <> ''
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY line_id DESC) = 1
), spots AS (
    SELECT try_cast(fields[16] AS BIGINT) AS x, try_cast(fields[17] AS BIGINT) AS y FROM latest
    WHERE regexp_full_match(fields[16], '[0-9]{1,9}') AND regexp_full_match(fields[17], '[0-9]{1,9}')
), across AS (
    SELECT *, (x // 250 + unnest(range(-3, 4))) * 250 AS grid_x FROM spots
), around AS (
    SELECT *, (y // 250 + unnest(range(-3, 4))) * 250 AS grid_y FROM across
), measured AS (
    SELECT *, (x - grid_x) * (x - grid_x) + (y - grid_y) * (y - grid_y) AS square FROM around
)
SELECT grid_x, grid_y, count(*) AS incidents, sum(3e6 / (pi() * 250000) * pow(1 - square / 250000, 2)) AS density
FROM measured WHERE square < 250000
GROUP BY grid_x, grid_y
