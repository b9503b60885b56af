-- with: _decoded, _daily_scored
, per_site AS (
  SELECT site, count(*) AS n,
         CAST(sum(greatest(ext_temp_flag, int_temp_flag, int_hum_flag)) AS BIGINT) AS flagged
  FROM daily_scored GROUP BY site
)
SELECT CAST(row_number() OVER (ORDER BY flagged / n DESC, n DESC, site) AS INTEGER) AS rank,
       site, n, flagged, flagged / n AS rate
FROM per_site ORDER BY rank LIMIT 10
