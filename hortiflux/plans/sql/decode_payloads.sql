-- with: _decoded
SELECT kafka_partition, kafka_offset, site, status FROM decoded
