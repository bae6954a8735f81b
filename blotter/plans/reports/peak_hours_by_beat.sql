WITH stretches AS (
    SELECT beat, primary_type, start_hour::INT AS start_hour,
        count(*) FILTER ((hour_of_day - start_hour + 24) % 24 < 4) AS peak_incidents, count(*) AS incidents
    FROM (
        SELECT beat, upper(primary_type) AS primary_type, hour(occurred_at) AS hour_of_day,
            unnest(range(24)) AS start_hour
        FROM incidents
        WHERE occurred_at IS NOT NULL AND beat IS NOT NULL AND primary_type IS NOT NULL
    )
    GROUP BY ALL
)
SELECT *, floor(peak_incidents / incidents * 10000 + 0.5) / 100 AS pct_in_peak
FROM stretches
QUALIFY row_number() OVER (PARTITION BY beat, primary_type ORDER BY peak_incidents DESC, start_hour) = 1
