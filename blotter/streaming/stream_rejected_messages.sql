-- uses: classified_messages
SELECT message_id, topic_partition, partition_offset, reason, payload
FROM classified_messages
WHERE reason IS NOT NULL
