-- with: _decoded, _daily_scored
SELECT kafka_partition, kafka_offset, ext_temp_high, int_temp_high, int_hum_high FROM daily_scored
