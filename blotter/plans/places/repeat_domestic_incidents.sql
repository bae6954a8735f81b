SELECT id, block, occurred_at,
    (max({'at': occurred_at, 'id': id}) OVER earlier).id AS previous_id, max(occurred_at) OVER earlier AS previous_at,
    count(*) OVER recent AS prior_30_days
FROM incidents
WHERE domestic AND block IS NOT NULL AND occurred_at IS NOT NULL
WINDOW earlier AS (
    PARTITION BY block ORDER BY occurred_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
), recent AS (
    PARTITION BY block ORDER BY occurred_at RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
