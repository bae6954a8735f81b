SELECT *, (row_number() OVER (ORDER BY incidents DESC, hour_of_day))::INT AS ranking
FROM (
    SELECT hour(occurred_at)::INT AS hour_of_day, count(*) AS incidents
    FROM incidents
    WHERE occurred_at IS NOT NULL
    GROUP BY ALL
)
