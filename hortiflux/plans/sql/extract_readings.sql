-- with: _decoded
SELECT kafka_partition, kafka_offset, broker_ts, site, ts, ext_temp, int_temp, int_hum FROM readings
