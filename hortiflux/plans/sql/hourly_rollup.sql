-- with: _decoded
SELECT site, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, count(*) AS n, min(ext_temp) AS ext_temp_min, avg(ext_temp) AS ext_temp_mean, max(ext_temp) AS ext_temp_max, min(int_temp) AS int_temp_min, avg(int_temp) AS int_temp_mean, max(int_temp) AS int_temp_max, min(int_hum) AS int_hum_min, avg(int_hum) AS int_hum_mean, max(int_hum) AS int_hum_max FROM readings GROUP BY ALL
