-- with: _decoded, _daily_scored
SELECT kafka_partition, kafka_offset, ext_temp_flag, int_temp_flag, int_hum_flag FROM daily_scored
