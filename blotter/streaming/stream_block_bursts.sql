-- uses: stream_decode_messages
WITH marked AS (
    SELECT *, occurred_at > lag(occurred_at) OVER (PARTITION BY block ORDER BY occurred_at) + INTERVAL 24 HOUR AS opens
    FROM stream_decode_messages
    WHERE block IS NOT NULL AND arrived_at < occurred_at + INTERVAL 365 DAY
)
SELECT block, min(occurred_at) AS first_at, max(occurred_at) AS last_at, count(*) AS reports,
    count(*) FILTER (arrest) AS arrests
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY block ORDER BY occurred_at) AS burst FROM marked)
GROUP BY block, burst
HAVING count(*) >= 3
