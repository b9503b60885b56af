-- with: _decoded
, zeroed AS (
  SELECT kafka_partition, kafka_offset, broker_ts, site, ts, day,
         coalesce(ext_temp, 0.0) AS ext_temp, coalesce(int_temp, 0.0) AS int_temp, coalesce(int_hum, 0.0) AS int_hum
  FROM readings
), stats AS (
  SELECT site, day, count(ext_temp) AS ext_temp_n, avg(ext_temp) AS ext_temp_mean, CASE WHEN count(ext_temp) = 1 THEN 0.0 ELSE stddev_samp(ext_temp) END AS ext_temp_std, count(int_temp) AS int_temp_n, avg(int_temp) AS int_temp_mean, CASE WHEN count(int_temp) = 1 THEN 0.0 ELSE stddev_samp(int_temp) END AS int_temp_std, count(int_hum) AS int_hum_n, avg(int_hum) AS int_hum_mean, CASE WHEN count(int_hum) = 1 THEN 0.0 ELSE stddev_samp(int_hum) END AS int_hum_std
  FROM zeroed GROUP BY site, day
), flagged AS (
  SELECT z.*, CAST(CASE WHEN s.ext_temp_std > 0 AND (s.ext_temp_n - 1) > 1.5 * sqrt(s.ext_temp_n) AND (z.ext_temp < (s.ext_temp_mean - 1.5 * s.ext_temp_std) - 1e-12 * (abs(s.ext_temp_mean - 1.5 * s.ext_temp_std) + abs(s.ext_temp_mean + 1.5 * s.ext_temp_std)) OR z.ext_temp > (s.ext_temp_mean + 1.5 * s.ext_temp_std) + 1e-12 * (abs(s.ext_temp_mean - 1.5 * s.ext_temp_std) + abs(s.ext_temp_mean + 1.5 * s.ext_temp_std))) THEN 1 ELSE 0 END AS INTEGER) AS ext_temp_flag, CAST(CASE WHEN s.int_temp_std > 0 AND (s.int_temp_n - 1) > 1.5 * sqrt(s.int_temp_n) AND (z.int_temp < (s.int_temp_mean - 1.5 * s.int_temp_std) - 1e-12 * (abs(s.int_temp_mean - 1.5 * s.int_temp_std) + abs(s.int_temp_mean + 1.5 * s.int_temp_std)) OR z.int_temp > (s.int_temp_mean + 1.5 * s.int_temp_std) + 1e-12 * (abs(s.int_temp_mean - 1.5 * s.int_temp_std) + abs(s.int_temp_mean + 1.5 * s.int_temp_std))) THEN 1 ELSE 0 END AS INTEGER) AS int_temp_flag, CAST(CASE WHEN s.int_hum_std > 0 AND (s.int_hum_n - 1) > 1.5 * sqrt(s.int_hum_n) AND (z.int_hum < (s.int_hum_mean - 1.5 * s.int_hum_std) - 1e-12 * (abs(s.int_hum_mean - 1.5 * s.int_hum_std) + abs(s.int_hum_mean + 1.5 * s.int_hum_std)) OR z.int_hum > (s.int_hum_mean + 1.5 * s.int_hum_std) + 1e-12 * (abs(s.int_hum_mean - 1.5 * s.int_hum_std) + abs(s.int_hum_mean + 1.5 * s.int_hum_std))) THEN 1 ELSE 0 END AS INTEGER) AS int_hum_flag
  FROM zeroed z JOIN stats s USING (site, day)
)
SELECT kafka_partition, kafka_offset, site, ts, ext_temp, int_temp, int_hum, ext_temp_flag, int_temp_flag, int_hum_flag,
       CASE WHEN ext_temp_flag = 1 THEN ext_temp + 0.0 ELSE 0.0 END AS ext_temp_masked, CASE WHEN int_temp_flag = 1 THEN int_temp + 0.0 ELSE 0.0 END AS int_temp_masked, CASE WHEN int_hum_flag = 1 THEN int_hum + 0.0 ELSE 0.0 END AS int_hum_masked
FROM flagged
