SELECT topic_partition, lag(partition_offset) OVER offsets + 1 AS first_missing, partition_offset - 1 AS last_missing,
    partition_offset - lag(partition_offset) OVER offsets - 1 AS missing_count,
    lag(min(arrived_at)) OVER offsets AS before_at, min(arrived_at) AS after_at
FROM incident_messages
GROUP BY topic_partition, partition_offset
WINDOW offsets AS (PARTITION BY topic_partition ORDER BY partition_offset)
QUALIFY missing_count > 0
