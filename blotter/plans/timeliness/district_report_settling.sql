-- uses: windowed_messages
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY window_start, district ORDER BY arrived_at) AS place,
        count(*) OVER (PARTITION BY window_start, district) AS total_crimes
    FROM windowed_messages
)
SELECT window_start, window_end, district, count(*) FILTER (arrived_at < window_end) AS on_time_crimes, total_crimes,
    floor(on_time_crimes / total_crimes * 10000 + 0.5) / 100 AS pct_on_time,
    greatest(0, (min(arrived_at) FILTER (100 * place >= 95 * total_crimes))::DATE - window_end::DATE + 1)::INT
        AS days_to_settle
FROM ordered
GROUP BY window_start, window_end, district, total_crimes
