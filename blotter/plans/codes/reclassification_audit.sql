-- uses: stream_decode_messages
WITH firsts AS (
    SELECT district, iucr, coalesce(index_code = 'I', false) AS was_index,
        first_value(iucr) OVER newest AS last_iucr,
        coalesce(first_value(index_code) OVER newest = 'I', false) AS is_index
    FROM stream_decode_messages LEFT JOIN offense_codes USING (iucr)
    WHERE id <> ''
    WINDOW newest AS (PARTITION BY id ORDER BY arrived_at DESC, message_id DESC)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, message_id) = 1
)
SELECT district, count(*) AS incidents, count(*) FILTER (was_index) AS first_index,
    count(*) FILTER (iucr IS DISTINCT FROM last_iucr) AS recoded,
    count(*) FILTER (is_index AND NOT was_index) AS upgraded,
    count(*) FILTER (was_index AND NOT is_index) AS downgraded,
    floor(downgraded / greatest(first_index, 1) * 10000 + 0.5) / 100 AS pct_downgraded
FROM firsts
GROUP BY district
