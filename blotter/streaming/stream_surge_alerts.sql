-- uses: windowed_messages
WITH thresholds AS (
    SELECT district, greatest(
        3, 21 * count(*) // (SELECT 2 * (max(occurred_at)::DATE - min(occurred_at)::DATE + 1) FROM incidents) + 1
    ) AS threshold
    FROM incidents
    WHERE occurred_at IS NOT NULL
    GROUP BY district
)
SELECT window_start, window_end, district, threshold, arrived_at AS alerted_at
FROM windowed_messages JOIN thresholds USING (district)
QUALIFY row_number() OVER (PARTITION BY window_start, district ORDER BY arrived_at) = threshold
