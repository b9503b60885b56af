-- with: _decoded
SELECT kafka_partition, kafka_offset, broker_ts, msg_key, payload FROM records
