-- with: _decoded
SELECT kafka_partition, kafka_offset, strftime(timezone('UTC', ts), '%d-%m-%Y %H:%M:%S') AS ts_text FROM readings
