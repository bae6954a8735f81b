-- uses: stream_decode_messages
WITH openings AS (
    SELECT *
    FROM stream_decode_messages
    WHERE id <> ''
    QUALIFY (occurred_at, iucr, arrest, domestic, district) IS DISTINCT FROM
        lag((occurred_at, iucr, arrest, domestic, district)) OVER (PARTITION BY id ORDER BY arrived_at, message_id)
)
SELECT id, (row_number() OVER arrivals)::INT AS version_number, arrived_at AS valid_from,
    lead(arrived_at) OVER arrivals AS valid_to, occurred_at, iucr, arrest, domestic, district
FROM openings
WINDOW arrivals AS (PARTITION BY id ORDER BY arrived_at, message_id)
