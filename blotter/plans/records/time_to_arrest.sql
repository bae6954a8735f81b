-- uses: stream_decode_messages
WITH firsts AS (
    SELECT *, epoch_us(min(arrived_at) FILTER (arrest) OVER (PARTITION BY id)) - epoch_us(arrived_at) AS wait
    FROM stream_decode_messages
    WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, message_id) = 1
)
SELECT upper(primary_type) AS primary_type, count(*) AS open_incidents, count(wait) AS later_arrested,
    median(wait / 3.6e9) AS median_hours, max(wait / 3.6e9) AS max_hours
FROM firsts
WHERE NOT arrest
GROUP BY 1
