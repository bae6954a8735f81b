-- uses: street_incidents
SELECT primary_type, abs(a.number - b.number) AS block_distance,
    abs(a.occurred_at::DATE - b.occurred_at::DATE)::INT AS day_gap, count(*) AS pair_count
FROM street_incidents AS a JOIN street_incidents AS b USING (primary_type, street)
WHERE a.id < b.id AND block_distance <= 2 AND day_gap <= 14
GROUP BY ALL
