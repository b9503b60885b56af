-- with: _decoded
SELECT site, day, count(*) AS n,
       count(*) FILTER (WHERE (epoch_us(broker_ts) - epoch_us(ts)) / 1e6 > 3600) AS late,
       max((epoch_us(broker_ts) - epoch_us(ts)) / 1e6) AS max_lag_s
FROM readings WHERE epoch(ts) >= 86400 GROUP BY site, day
