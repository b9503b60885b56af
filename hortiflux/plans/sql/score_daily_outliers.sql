-- with: _decoded, _daily_scored
SELECT kafka_partition, kafka_offset, site, ts, row_key, ext_temp, int_temp, int_hum, ext_temp_flag, int_temp_flag, int_hum_flag, ext_temp_masked, int_temp_masked, int_hum_masked FROM daily_scored
