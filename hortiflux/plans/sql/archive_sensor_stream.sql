-- with: _decoded
SELECT CAST(row_number() OVER (ORDER BY broker_ts, kafka_partition, kafka_offset) - 1 AS BIGINT) AS row_id,
       kafka_partition, kafka_offset, broker_ts, msg_key, payload
FROM records
