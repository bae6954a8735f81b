WITH hours AS (
    SELECT upper(primary_type) AS primary_type, hour(occurred_at)::INT AS hour_of_day, count(*) AS incidents,
        count(*) FILTER (strftime(occurred_at, '%M:%S') = '00:00') AS on_the_hour
    FROM incidents
    WHERE occurred_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, floor(on_the_hour / incidents * 10000 + 0.5) / 100 AS pct_on_the_hour,
    on_the_hour - (incidents - on_the_hour) * (
        SELECT sum(other.on_the_hour) / nullif(sum(other.incidents - other.on_the_hour), 0)
        FROM hours AS other
        WHERE other.primary_type IS NOT DISTINCT FROM hours.primary_type AND other.hour_of_day <> hours.hour_of_day
    ) AS excess
FROM hours
