-- with: _decoded, _daily_scored
SELECT site, ts, row_key, kafka_partition, kafka_offset, ext_temp, int_temp, int_hum, ext_temp_flag, int_temp_flag, int_hum_flag, ext_temp_masked, int_temp_masked, int_hum_masked FROM resolved
