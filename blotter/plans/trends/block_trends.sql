WITH located AS (
    SELECT block, occurred_at::DATE - DATE '1970-01-01' AS day_number
    FROM incidents
    WHERE occurred_at IS NOT NULL AND block IS NOT NULL
), shifts AS (
    SELECT block, count(*) AS incidents, avg(day_number) - (SELECT avg(day_number) FROM located) AS shift_days
    FROM located
    GROUP BY block
    HAVING count(*) >= 10
), scores AS (
    SELECT *, coalesce(shift_days * sqrt(incidents) / (SELECT nullif(stddev_pop(day_number), 0) FROM located), 0)
        AS trend_score
    FROM shifts
)
SELECT *, CASE WHEN trend_score >= 3 THEN 'rising' WHEN trend_score <= -3 THEN 'falling' ELSE 'steady' END AS trend
FROM scores
