WITH pairs AS (
    SELECT upper(primary_type) AS primary_type, upper(location_description) AS location_description,
        count(*) AS incidents
    FROM incidents
    WHERE primary_type IS NOT NULL AND location_description IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, incidents / sum(incidents) OVER (PARTITION BY location_description) AS share_at_location,
    sum(incidents) OVER (PARTITION BY primary_type) * sum(incidents) OVER (PARTITION BY location_description)
        / sum(incidents) OVER () AS expected,
    incidents / expected AS lift
FROM pairs
