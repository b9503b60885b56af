-- with: _decoded, _daily_scored
SELECT kafka_partition, kafka_offset, ext_temp_masked, int_temp_masked, int_hum_masked FROM daily_scored
