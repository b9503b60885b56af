-- with: _decoded
SELECT kafka_partition, kafka_offset, raw_timestamp, ts FROM decoded WHERE status <> 'malformed'
