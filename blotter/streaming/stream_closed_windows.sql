-- uses: stream_district_report
SELECT window_start, window_end, window_end + INTERVAL 365 DAY AS closed_at, * EXCLUDE (window_start, window_end)
FROM stream_district_report
WHERE closed_at <= (SELECT max(arrived_at) FROM incident_messages)
