WITH dated AS (
    SELECT id, district, arrest, (isodow(occurred_at) - 1) * 24 + hour(occurred_at) AS cell
    FROM incidents
    WHERE occurred_at IS NOT NULL
), grid AS (
    SELECT district, count(*) AS total, unnest(range(168)) AS cell FROM dated GROUP BY district
)
SELECT grid.district, (grid.cell // 24 + 1)::INT AS day_of_week, (grid.cell % 24)::INT AS hour_of_day,
    count(id) AS incidents, count(id) FILTER (arrest) AS arrests, 168 * count(id) / total AS load_factor
FROM grid LEFT JOIN dated ON dated.district IS NOT DISTINCT FROM grid.district AND dated.cell = grid.cell
GROUP BY grid.district, grid.cell, total
