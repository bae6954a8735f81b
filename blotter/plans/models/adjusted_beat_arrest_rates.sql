WITH RECURSIVE cells AS (
    SELECT beat, iucr, count(*) AS n, count(*) FILTER (arrest) AS arrested
    FROM incidents
    WHERE beat IS NOT NULL AND iucr IS NOT NULL AND arrest IS NOT NULL
    GROUP BY ALL
), fits (iteration, beat, expected_arrests, arrest_factor) AS (
    SELECT DISTINCT 0, beat, 0::DOUBLE, 1::DOUBLE FROM cells
    UNION ALL
    SELECT iteration + 1, beat, sum(n * rate), coalesce(sum(arrested) / nullif(sum(n * rate), 0), 0)
    FROM (
        SELECT *, coalesce(sum(arrested) OVER code / nullif(sum(n * arrest_factor) OVER code, 0), 0) AS rate
        FROM cells JOIN fits USING (beat)
        WHERE iteration < 20
        WINDOW code AS (PARTITION BY iucr)
    )
    GROUP BY iteration, beat
)
SELECT beat, sum(n)::BIGINT AS incidents, sum(arrested)::BIGINT AS arrests, expected_arrests, arrest_factor
FROM cells JOIN fits USING (beat)
WHERE iteration = 20
GROUP BY ALL
