WITH unlisted AS (
    SELECT *, count(primary_type) OVER (PARTITION BY iucr, primary_type) AS type_uses
    FROM incidents ANTI JOIN offense_codes USING (iucr)
), codes AS (
    SELECT iucr, count(*) AS incidents, min(occurred_at) AS first_at, max(occurred_at) AS last_at,
        first(primary_type ORDER BY type_uses DESC, primary_type) AS usual_type
    FROM unlisted
    GROUP BY iucr
)
SELECT codes.*, listed.iucr AS suggested_iucr
FROM codes LEFT JOIN offense_codes AS listed
    ON listed.iucr = repeat('0', 4 - length(trim(codes.iucr, ' '))) || trim(codes.iucr, ' ')
