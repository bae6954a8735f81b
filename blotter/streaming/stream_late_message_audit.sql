-- uses: stream_decode_messages
SELECT message_id, id, district, occurred_at, arrived_at,
    len(list_filter(range(1, 8), lambda ahead: arrived_at >= occurred_at::DATE + to_days(ahead + 365)))::INT
        AS dropped_windows,
    (arrived_at::DATE - occurred_at::DATE)::INT AS days_late
FROM stream_decode_messages
WHERE dropped_windows > 0
