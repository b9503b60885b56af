-- with: _decoded
SELECT kafka_partition, kafka_offset, site || '_' || CAST(epoch_ms(ts) AS VARCHAR) AS row_key FROM readings
