SELECT topic, kafka_partition, count(*) AS rows, count(DISTINCT msg_id) AS messages,
       count(*) - count(DISTINCT msg_id) AS repeats, min(partition_offset) AS first_offset,
       max(partition_offset) AS last_offset,
       max(partition_offset) - min(partition_offset) + 1 - count(DISTINCT partition_offset) AS missing,
       count(DISTINCT msg_id) FILTER (WHERE value IS NULL) AS null_values
FROM sensor_feed GROUP BY topic, kafka_partition
