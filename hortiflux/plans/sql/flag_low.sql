-- with: _decoded, _daily_scored
SELECT kafka_partition, kafka_offset, ext_temp_low, int_temp_low, int_hum_low FROM daily_scored
