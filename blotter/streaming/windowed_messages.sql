-- uses: stream_decode_messages
-- Each valid message once per seven-day window in which it counts.
SELECT *, window_start + INTERVAL 7 DAY AS window_end
FROM (SELECT *, occurred_at::DATE - to_days(unnest(range(7))) AS window_start FROM stream_decode_messages)
WHERE arrived_at < window_end + INTERVAL 365 DAY
