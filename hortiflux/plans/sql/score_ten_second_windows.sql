-- with: _decoded
, windowed AS (
  SELECT *, to_timestamp(floor(epoch(ts) / 10) * 10) AS window_start FROM readings
), wstats AS (
  SELECT site, window_start, count(*) AS n, count(ext_temp) AS ext_temp_n, avg(ext_temp) AS ext_temp_mean, CASE WHEN count(ext_temp) = 1 THEN 0.0 ELSE var_samp(ext_temp) END AS ext_temp_var, sqrt(CASE WHEN count(ext_temp) = 1 THEN 0.0 ELSE var_samp(ext_temp) END) AS ext_temp_std, count(int_temp) AS int_temp_n, avg(int_temp) AS int_temp_mean, CASE WHEN count(int_temp) = 1 THEN 0.0 ELSE var_samp(int_temp) END AS int_temp_var, sqrt(CASE WHEN count(int_temp) = 1 THEN 0.0 ELSE var_samp(int_temp) END) AS int_temp_std, count(int_hum) AS int_hum_n, avg(int_hum) AS int_hum_mean, CASE WHEN count(int_hum) = 1 THEN 0.0 ELSE var_samp(int_hum) END AS int_hum_var, sqrt(CASE WHEN count(int_hum) = 1 THEN 0.0 ELSE var_samp(int_hum) END) AS int_hum_std
  FROM windowed GROUP BY site, window_start
)
, flagged AS (
  SELECT w.*, CAST(CASE WHEN s.ext_temp_std > 0 AND (s.ext_temp_n - 1) > 1.5 * sqrt(s.ext_temp_n) AND (w.ext_temp < (s.ext_temp_mean - 1.5 * s.ext_temp_std) - 1e-12 * (abs(s.ext_temp_mean - 1.5 * s.ext_temp_std) + abs(s.ext_temp_mean + 1.5 * s.ext_temp_std)) OR w.ext_temp > (s.ext_temp_mean + 1.5 * s.ext_temp_std) + 1e-12 * (abs(s.ext_temp_mean - 1.5 * s.ext_temp_std) + abs(s.ext_temp_mean + 1.5 * s.ext_temp_std))) THEN 1 ELSE 0 END AS INTEGER) AS ext_temp_flag, CAST(CASE WHEN s.int_temp_std > 0 AND (s.int_temp_n - 1) > 1.5 * sqrt(s.int_temp_n) AND (w.int_temp < (s.int_temp_mean - 1.5 * s.int_temp_std) - 1e-12 * (abs(s.int_temp_mean - 1.5 * s.int_temp_std) + abs(s.int_temp_mean + 1.5 * s.int_temp_std)) OR w.int_temp > (s.int_temp_mean + 1.5 * s.int_temp_std) + 1e-12 * (abs(s.int_temp_mean - 1.5 * s.int_temp_std) + abs(s.int_temp_mean + 1.5 * s.int_temp_std))) THEN 1 ELSE 0 END AS INTEGER) AS int_temp_flag, CAST(CASE WHEN s.int_hum_std > 0 AND (s.int_hum_n - 1) > 1.5 * sqrt(s.int_hum_n) AND (w.int_hum < (s.int_hum_mean - 1.5 * s.int_hum_std) - 1e-12 * (abs(s.int_hum_mean - 1.5 * s.int_hum_std) + abs(s.int_hum_mean + 1.5 * s.int_hum_std)) OR w.int_hum > (s.int_hum_mean + 1.5 * s.int_hum_std) + 1e-12 * (abs(s.int_hum_mean - 1.5 * s.int_hum_std) + abs(s.int_hum_mean + 1.5 * s.int_hum_std))) THEN 1 ELSE 0 END AS INTEGER) AS int_hum_flag
  FROM windowed w JOIN wstats s USING (site, window_start)
)
SELECT kafka_partition, kafka_offset, site, ts, window_start, ext_temp_flag, int_temp_flag, int_hum_flag,
       CASE WHEN ext_temp_flag = 1 THEN ext_temp + 0.0 ELSE 0.0 END AS ext_temp_masked, CASE WHEN int_temp_flag = 1 THEN int_temp + 0.0 ELSE 0.0 END AS int_temp_masked, CASE WHEN int_hum_flag = 1 THEN int_hum + 0.0 ELSE 0.0 END AS int_hum_masked
FROM flagged
