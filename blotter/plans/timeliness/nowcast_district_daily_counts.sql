-- uses: stream_decode_messages
WITH capture AS (
    SELECT max(arrived_at)::DATE AS today, least(91, greatest(0, today - min(arrived_at)::DATE - 27)) AS settled_days
    FROM incident_messages
), recent AS (
    SELECT district, (SELECT today FROM capture) - occurred_at::DATE AS age,
        arrived_at::DATE - occurred_at::DATE AS days_late, unnest(range(28))::INT AS wait
    FROM stream_decode_messages
    WHERE age BETWEEN 0 AND 27 + (SELECT settled_days FROM capture) AND days_late <= 28
)
SELECT district, (SELECT today FROM capture) - wait AS incident_date, count(*) FILTER (age = wait) AS reported,
    reported + count(*) FILTER (age >= 28 AND days_late > wait) / (SELECT greatest(settled_days, 1) FROM capture)
        AS nowcast
FROM recent
GROUP BY district, wait
