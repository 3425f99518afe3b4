SELECT
    topic_partition,
    lag(topic_offset) OVER in_order + 1 AS first_missing,
    topic_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_count,
    make_timestamp(epoch_us(lag(broker_time) OVER in_order)) AS time_before,
    make_timestamp(epoch_us(broker_time)) AS time_after
FROM feed_messages
WINDOW in_order AS (PARTITION BY topic_partition ORDER BY topic_offset, broker_time)
QUALIFY missing_count > 0
