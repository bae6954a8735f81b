-- uses: street_incidents
WITH RECURSIVE marked AS (
    SELECT *, coalesce(occurred_at > lag(occurred_at) OVER on_block + INTERVAL 72 HOUR, true) AS opens
    FROM street_incidents
    WINDOW on_block AS (PARTITION BY primary_type, street, number ORDER BY occurred_at, id)
), runs AS (
    -- Unbroken runs on one block.
    SELECT primary_type, street, number, min(id) AS run, count(*) AS incidents,
        min(occurred_at) AS first_at, max(occurred_at) AS last_at
    FROM (
        SELECT *, count_if(opens) OVER (PARTITION BY primary_type, street, number ORDER BY occurred_at, id) AS place
        FROM marked
    )
    GROUP BY primary_type, street, number, place
), links AS (
    SELECT a.run, b.run AS other
    FROM runs AS a JOIN runs AS b USING (primary_type, street)
    WHERE abs(a.number - b.number) = 1
        AND a.first_at <= b.last_at + INTERVAL 72 HOUR AND b.first_at <= a.last_at + INTERVAL 72 HOUR
), reached (run, origin) AS (
    SELECT run, run FROM runs
    UNION
    SELECT other, origin FROM reached JOIN links USING (run) WHERE origin < other
)
SELECT series_id, primary_type, street, sum(incidents)::BIGINT AS incidents, count(DISTINCT number)::INT AS blocks,
    min(first_at) AS first_at, max(last_at) AS last_at
FROM runs JOIN (SELECT run, min(origin) AS series_id FROM reached GROUP BY run) USING (run)
GROUP BY series_id, primary_type, street
HAVING sum(incidents) >= 3
