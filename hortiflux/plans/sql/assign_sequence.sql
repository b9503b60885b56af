-- with: _decoded
SELECT CAST(row_number() OVER (ORDER BY broker_ts, kafka_partition, kafka_offset) - 1 AS BIGINT) AS seq,
       kafka_partition, kafka_offset
FROM records
