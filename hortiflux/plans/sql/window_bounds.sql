-- with: _decoded
, windowed AS (
  SELECT *, to_timestamp(floor(epoch(ts) / 10) * 10) AS window_start FROM readings
), wstats AS (
  SELECT site, window_start, count(*) AS n, avg(ext_temp) AS ext_temp_mean, CASE WHEN count(ext_temp) = 1 THEN 0.0 ELSE var_samp(ext_temp) END AS ext_temp_var, sqrt(CASE WHEN count(ext_temp) = 1 THEN 0.0 ELSE var_samp(ext_temp) END) AS ext_temp_std, avg(int_temp) AS int_temp_mean, CASE WHEN count(int_temp) = 1 THEN 0.0 ELSE var_samp(int_temp) END AS int_temp_var, sqrt(CASE WHEN count(int_temp) = 1 THEN 0.0 ELSE var_samp(int_temp) END) AS int_temp_std, avg(int_hum) AS int_hum_mean, CASE WHEN count(int_hum) = 1 THEN 0.0 ELSE var_samp(int_hum) END AS int_hum_var, sqrt(CASE WHEN count(int_hum) = 1 THEN 0.0 ELSE var_samp(int_hum) END) AS int_hum_std
  FROM windowed GROUP BY site, window_start
)
SELECT site, window_start, ext_temp_mean - 1.5 * ext_temp_std AS ext_temp_lower, ext_temp_mean + 1.5 * ext_temp_std AS ext_temp_upper, int_temp_mean - 1.5 * int_temp_std AS int_temp_lower, int_temp_mean + 1.5 * int_temp_std AS int_temp_upper, int_hum_mean - 1.5 * int_hum_std AS int_hum_lower, int_hum_mean + 1.5 * int_hum_std AS int_hum_upper FROM wstats
