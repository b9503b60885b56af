-- Distinct topic records, validated and decoded: status, raw and parsed
-- timestamp, and the metrics at sensor positions 0, 3 and 4.
records AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset)
         kafka_partition, kafka_offset, broker_ts, msg_key, payload
  FROM sensor_messages
), docs AS (
  SELECT *,
         CASE WHEN json_valid(payload)
                   AND regexp_matches(payload, '^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*$')
                   AND json_type(json_extract(payload, '$.record.sdata[0]')) = 'OBJECT'
              THEN json_extract(payload, '$.record.sdata[0]') END AS cur
  FROM records
), stamped AS (
  SELECT *,
         CASE WHEN json_type(cur, '$.timestamp') = 'VARCHAR'
              THEN json_extract_string(cur, '$.timestamp') END AS raw_timestamp
  FROM docs
), timed AS (
  SELECT *,
         CASE WHEN regexp_matches(raw_timestamp, '^\d{4}-\d{1,2}-\d{1,2}[ _]\d{1,2}:\d{1,2}:\d{1,2}$')
              THEN to_timestamp(epoch(try_strptime(replace(raw_timestamp, '_', ' '), '%Y-%m-%d %H:%M:%S')))
         END AS ts,
         CASE WHEN json_type(cur, '$.sensors[0].value') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(json_extract(cur, '$.sensors[0].value') AS DOUBLE) END AS v0,
         CASE WHEN json_type(cur, '$.sensors[3].value') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(json_extract(cur, '$.sensors[3].value') AS DOUBLE) END AS v3,
         CASE WHEN json_type(cur, '$.sensors[4].value') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(json_extract(cur, '$.sensors[4].value') AS DOUBLE) END AS v4
  FROM stamped
), decoded AS (
  SELECT kafka_partition, kafka_offset, broker_ts, msg_key AS site, payload, raw_timestamp, ts,
         CASE WHEN cur IS NULL THEN 'malformed' WHEN ts IS NULL THEN 'bad_timestamp' ELSE 'ok' END AS status,
         CASE WHEN isfinite(v0) THEN v0 END AS ext_temp,
         CASE WHEN isfinite(v3) THEN v3 END AS int_temp,
         CASE WHEN isfinite(v4) THEN v4 END AS int_hum
  FROM timed
), readings AS (
  SELECT kafka_partition, kafka_offset, broker_ts, site, ts, ext_temp, int_temp, int_hum,
         CAST(timezone('UTC', ts) AS DATE) AS day
  FROM decoded WHERE status = 'ok'
)
