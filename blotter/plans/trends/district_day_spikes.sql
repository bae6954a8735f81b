WITH days AS (
    SELECT district, occurred_at::DATE AS incident_date, count(*) AS incidents
    FROM incidents
    WHERE occurred_at IS NOT NULL
    GROUP BY ALL
), baselines AS (
    SELECT today.*, coalesce(sum(earlier.incidents), 0) AS total,
        28 * coalesce(sum(earlier.incidents * earlier.incidents), 0) - total * total AS scatter
    FROM days AS today LEFT JOIN days AS earlier
        ON earlier.district IS NOT DISTINCT FROM today.district
        AND earlier.incident_date BETWEEN today.incident_date - 28 AND today.incident_date - 1
    WHERE today.incident_date >= (SELECT min(incident_date) + 28 FROM days)
    GROUP BY today.district, today.incident_date, today.incidents
)
SELECT district, incident_date, incidents, total / 28 AS baseline_mean, sqrt(scatter) / 28 AS baseline_stddev
FROM baselines
WHERE incidents >= 3 AND 28 * incidents > total AND (28 * incidents - total) * (28 * incidents - total) > 9 * scatter
