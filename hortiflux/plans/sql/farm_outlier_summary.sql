-- with: _decoded, _daily_scored
, per_site AS (
  SELECT site, count(*) AS n, CAST(sum(ext_temp_flag) AS BIGINT) AS ext_temp_outliers, CAST(sum(int_temp_flag) AS BIGINT) AS int_temp_outliers, CAST(sum(int_hum_flag) AS BIGINT) AS int_hum_outliers
  FROM daily_scored GROUP BY site
)
SELECT g.farm_id, g.crop, count(*) AS sites, CAST(sum(p.n) AS BIGINT) AS n, CAST(sum(p.ext_temp_outliers) AS BIGINT) AS ext_temp_outliers, CAST(sum(p.int_temp_outliers) AS BIGINT) AS int_temp_outliers, CAST(sum(p.int_hum_outliers) AS BIGINT) AS int_hum_outliers
FROM per_site p LEFT JOIN greenhouses g USING (site)
GROUP BY g.farm_id, g.crop
