WITH weeks AS (
    SELECT window_start, district, count(*) FILTER (occurred_at >= window_start) AS total_crimes,
        count(*) FILTER (occurred_at < window_start) AS previous_total, total_crimes - previous_total AS rise
    FROM (
        SELECT *, occurred_at::DATE + to_days(unnest(range(-6, 8))) AS window_start
        FROM incidents
        WHERE occurred_at IS NOT NULL
    )
    GROUP BY window_start, district
)
SELECT *, 100 * rise / nullif(previous_total, 0) AS pct_change,
    (rank() OVER (PARTITION BY window_start ORDER BY rise DESC))::INT AS ranking
FROM weeks
