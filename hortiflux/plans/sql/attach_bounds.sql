-- with: _decoded, _daily_scored
SELECT kafka_partition, kafka_offset, site, ts, ext_temp, int_temp, int_hum, ext_temp_lower, ext_temp_upper, int_temp_lower, int_temp_upper, int_hum_lower, int_hum_upper FROM daily_scored
