-- 15-second arrival batch of each message and the batch's closing instant.
SELECT topic, kafka_partition, kafka_offset,
       (epoch_us(arrival_ts) // 1000) // 15000 AS batch_id,
       ((epoch_us(arrival_ts) // 1000) // 15000 + 1) * 15000 AS batch_end
FROM topic_messages
