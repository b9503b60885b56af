-- with: _decoded
, deliveries AS (
  SELECT msg_key AS site, CAST(timezone('UTC', broker_ts) AS DATE) AS day, count(*) AS deliveries
  FROM sensor_messages GROUP BY ALL
), per_status AS (
  SELECT site, CAST(timezone('UTC', broker_ts) AS DATE) AS day, count(*) AS records,
         count(*) FILTER (WHERE status = 'ok') AS ok,
         count(*) FILTER (WHERE status = 'malformed') AS malformed,
         count(*) FILTER (WHERE status = 'bad_timestamp') AS bad_timestamp,
         count(*) FILTER (WHERE status = 'ok' AND ext_temp IS NULL) AS null_ext_temp,
         count(*) FILTER (WHERE status = 'ok' AND int_temp IS NULL) AS null_int_temp,
         count(*) FILTER (WHERE status = 'ok' AND int_hum IS NULL) AS null_int_hum
  FROM decoded GROUP BY ALL
)
SELECT site, day, deliveries, records, ok, malformed, bad_timestamp, null_ext_temp, null_int_temp, null_int_hum
FROM deliveries JOIN per_status USING (site, day)
