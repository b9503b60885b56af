-- with: _decoded
SELECT kafka_partition, kafka_offset, broker_ts, site AS msg_key, status AS reason, payload
FROM decoded WHERE status IN ('malformed', 'bad_timestamp')
