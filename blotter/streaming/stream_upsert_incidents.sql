-- uses: stream_decode_messages
SELECT * EXCLUDE (message_id, arrived_at), message_id, arrived_at,
    min(arrived_at) OVER (PARTITION BY id) AS first_arrived_at
FROM stream_decode_messages
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, message_id DESC) = 1
