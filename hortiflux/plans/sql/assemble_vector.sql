-- with: _decoded
SELECT kafka_partition, kafka_offset, [ext_temp, int_temp, int_hum] AS metrics FROM readings
