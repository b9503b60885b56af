-- with: _decoded
SELECT site, ts, count(*) AS readings,
       count(DISTINCT struct_pack(a := ext_temp, b := int_temp, c := int_hum)) AS distinct_values,
       arg_max(kafka_partition, (broker_ts, kafka_partition, kafka_offset)) AS kept_partition,
       arg_max(kafka_offset, (broker_ts, kafka_partition, kafka_offset)) AS kept_offset
FROM readings GROUP BY site, ts HAVING count(*) >= 2
