WITH RECURSIVE links AS (
    SELECT id, min(id) OVER (PARTITION BY case_number) AS other FROM incidents WHERE case_number <> ''
    UNION
    SELECT id, min(id) OVER (PARTITION BY block, occurred_at, iucr)
    FROM incidents
    WHERE block IS NOT NULL AND occurred_at IS NOT NULL AND iucr IS NOT NULL
), neighbours AS (
    SELECT id, other FROM links UNION SELECT other, id FROM links
), reached (id, origin) AS (
    SELECT id, id FROM incidents
    UNION
    SELECT other, origin FROM reached JOIN neighbours USING (id) WHERE origin < other
)
SELECT id, min(origin) AS event_id, count(*) OVER (PARTITION BY min(origin)) AS event_size
FROM reached
GROUP BY id
