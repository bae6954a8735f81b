WITH pauses AS (
    SELECT message_key, arrived_at AS silent_from,
        lead(arrived_at) OVER (PARTITION BY message_key ORDER BY arrived_at) AS resumed_at,
        epoch_us(coalesce(resumed_at, max(arrived_at) OVER ())) - epoch_us(arrived_at) AS micros
    FROM (SELECT DISTINCT message_key, arrived_at FROM incident_messages)
)
SELECT message_key, silent_from, resumed_at, micros // 3600000000 AS silent_hours
FROM pauses
WHERE message_key IS NOT NULL AND micros > 24 * 3600000000
