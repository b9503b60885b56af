-- with: _decoded
, seconds AS (
  SELECT site, day, ts, count(*) AS c FROM readings GROUP BY ALL
), gaps AS (
  SELECT *, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY site, day ORDER BY ts)) AS gap FROM seconds
)
SELECT site, day, CAST(sum(c) AS BIGINT) AS n, count(*) AS seconds, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS max_gap_s
FROM gaps GROUP BY site, day
