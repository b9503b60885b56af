-- with: _decoded, _daily_scored
SELECT site, day, count(*) AS n, CAST(sum(ext_temp_flag) AS BIGINT) AS ext_temp_outliers, CAST(sum(int_temp_flag) AS BIGINT) AS int_temp_outliers, CAST(sum(int_hum_flag) AS BIGINT) AS int_hum_outliers FROM daily_scored GROUP BY site, day
