-- Readings scored against the statistics of their site and UTC day.
daily_stats AS (
  SELECT site, day, count(*) AS n,
         count(ext_temp) AS ext_temp_n, avg(ext_temp) AS ext_temp_mean,
         CASE WHEN count(ext_temp) = 1 THEN 0.0 ELSE var_samp(ext_temp) END AS ext_temp_var,
         count(int_temp) AS int_temp_n, avg(int_temp) AS int_temp_mean,
         CASE WHEN count(int_temp) = 1 THEN 0.0 ELSE var_samp(int_temp) END AS int_temp_var,
         count(int_hum) AS int_hum_n, avg(int_hum) AS int_hum_mean,
         CASE WHEN count(int_hum) = 1 THEN 0.0 ELSE var_samp(int_hum) END AS int_hum_var
  FROM readings GROUP BY site, day
), daily_bounds AS (
  SELECT *,
         sqrt(ext_temp_var) AS ext_temp_std,
         ext_temp_mean - 1.5 * sqrt(ext_temp_var) AS ext_temp_lower, ext_temp_mean + 1.5 * sqrt(ext_temp_var) AS ext_temp_upper,
         sqrt(int_temp_var) AS int_temp_std,
         int_temp_mean - 1.5 * sqrt(int_temp_var) AS int_temp_lower, int_temp_mean + 1.5 * sqrt(int_temp_var) AS int_temp_upper,
         sqrt(int_hum_var) AS int_hum_std,
         int_hum_mean - 1.5 * sqrt(int_hum_var) AS int_hum_lower, int_hum_mean + 1.5 * sqrt(int_hum_var) AS int_hum_upper
  FROM daily_stats
), daily_flags AS (
  SELECT r.*, b.ext_temp_lower, b.ext_temp_upper, b.int_temp_lower, b.int_temp_upper, b.int_hum_lower, b.int_hum_upper,
         CAST(CASE WHEN b.ext_temp_std > 0 AND (b.ext_temp_n - 1) > 1.5 * sqrt(b.ext_temp_n) AND r.ext_temp < b.ext_temp_lower - 1e-12 * (abs(b.ext_temp_lower) + abs(b.ext_temp_upper)) THEN 1 ELSE 0 END AS INTEGER) AS ext_temp_low,
         CAST(CASE WHEN b.ext_temp_std > 0 AND (b.ext_temp_n - 1) > 1.5 * sqrt(b.ext_temp_n) AND r.ext_temp > b.ext_temp_upper + 1e-12 * (abs(b.ext_temp_lower) + abs(b.ext_temp_upper)) THEN 1 ELSE 0 END AS INTEGER) AS ext_temp_high,
         CAST(CASE WHEN b.int_temp_std > 0 AND (b.int_temp_n - 1) > 1.5 * sqrt(b.int_temp_n) AND r.int_temp < b.int_temp_lower - 1e-12 * (abs(b.int_temp_lower) + abs(b.int_temp_upper)) THEN 1 ELSE 0 END AS INTEGER) AS int_temp_low,
         CAST(CASE WHEN b.int_temp_std > 0 AND (b.int_temp_n - 1) > 1.5 * sqrt(b.int_temp_n) AND r.int_temp > b.int_temp_upper + 1e-12 * (abs(b.int_temp_lower) + abs(b.int_temp_upper)) THEN 1 ELSE 0 END AS INTEGER) AS int_temp_high,
         CAST(CASE WHEN b.int_hum_std > 0 AND (b.int_hum_n - 1) > 1.5 * sqrt(b.int_hum_n) AND r.int_hum < b.int_hum_lower - 1e-12 * (abs(b.int_hum_lower) + abs(b.int_hum_upper)) THEN 1 ELSE 0 END AS INTEGER) AS int_hum_low,
         CAST(CASE WHEN b.int_hum_std > 0 AND (b.int_hum_n - 1) > 1.5 * sqrt(b.int_hum_n) AND r.int_hum > b.int_hum_upper + 1e-12 * (abs(b.int_hum_lower) + abs(b.int_hum_upper)) THEN 1 ELSE 0 END AS INTEGER) AS int_hum_high
  FROM readings r JOIN daily_bounds b USING (site, day)
), daily_scored AS (
  SELECT *,
         ext_temp_low + ext_temp_high AS ext_temp_flag,
         int_temp_low + int_temp_high AS int_temp_flag,
         int_hum_low + int_hum_high AS int_hum_flag,
         CASE WHEN ext_temp_low + ext_temp_high = 1 THEN ext_temp + 0.0 ELSE 0.0 END AS ext_temp_masked,
         CASE WHEN int_temp_low + int_temp_high = 1 THEN int_temp + 0.0 ELSE 0.0 END AS int_temp_masked,
         CASE WHEN int_hum_low + int_hum_high = 1 THEN int_hum + 0.0 ELSE 0.0 END AS int_hum_masked,
         site || '_' || CAST(epoch_ms(ts) AS VARCHAR) AS row_key
  FROM daily_flags
), resolved AS (
  SELECT * FROM daily_scored
  QUALIFY row_number() OVER (PARTITION BY site, ts ORDER BY broker_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1
)
