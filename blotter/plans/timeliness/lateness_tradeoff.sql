-- uses: stream_decode_messages
WITH judged AS (
    SELECT allowed_days, district,
        len(list_filter(range(1, 8), lambda ahead: arrived_at >= occurred_at::DATE + to_days(ahead + allowed_days)))
            AS dropped
    FROM (SELECT *, unnest([0, 1, 7, 30, 90, 180, 365]) AS allowed_days FROM stream_decode_messages)
)
SELECT allowed_days, district, count(*) AS messages, count(*) FILTER (dropped > 0) AS late_messages,
    count(*) FILTER (dropped = 7) AS lost_messages,
    floor(sum(dropped) / (7 * count(*)) * 10000 + 0.5) / 100 AS pct_uncounted
FROM judged
GROUP BY allowed_days, district
