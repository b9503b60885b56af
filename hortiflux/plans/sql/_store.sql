-- Store cells: row-key parsing, newest versions and the decoded pivot.
key_parts AS (
  SELECT row_key,
         CASE WHEN regexp_matches(row_key, '^([\s\S]+)_([+-]?\d+)$')
              THEN TRY_CAST(regexp_extract(row_key, '^([\s\S]+)_([+-]?\d+)$', 2) AS BIGINT) END AS ms_raw
  FROM (SELECT DISTINCT row_key FROM store_cells)
), split AS (
  SELECT row_key,
         CASE WHEN ms_raw BETWEEN -62135596800000 AND 253402300799999
              THEN regexp_extract(row_key, '^([\s\S]+)_([+-]?\d+)$', 1) END AS site,
         CASE WHEN ms_raw BETWEEN -62135596800000 AND 253402300799999 THEN ms_raw END AS ms,
         CASE WHEN ms_raw BETWEEN -62135596800000 AND 253402300799999
              THEN to_timestamp(0) + to_milliseconds(ms_raw) END AS ts
  FROM key_parts
), latest AS (
  SELECT row_key, family, qualifier, max(cell_ts) AS cell_ts, arg_max(value, cell_ts) AS value,
         count(DISTINCT cell_ts) AS versions
  FROM store_cells GROUP BY row_key, family, qualifier
), numbers AS (
  SELECT l.row_key, l.family, l.qualifier,
         CASE WHEN regexp_matches(trim(l.value), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
                   AND isfinite(TRY_CAST(trim(l.value) AS DOUBLE))
              THEN TRY_CAST(trim(l.value) AS DOUBLE) END AS number
  FROM latest l
  WHERE l.family IN ('d', 'o') AND l.qualifier IN ('it', 'et', 'um')
), decoded_cells AS (
  SELECT s.row_key, s.site, s.ts, s.ms,
         max(n.number) FILTER (WHERE n.family = 'd' AND n.qualifier = 'it') AS d_it,
         max(n.number) FILTER (WHERE n.family = 'd' AND n.qualifier = 'et') AS d_et,
         max(n.number) FILTER (WHERE n.family = 'd' AND n.qualifier = 'um') AS d_um,
         max(n.number) FILTER (WHERE n.family = 'o' AND n.qualifier = 'it') AS o_it,
         max(n.number) FILTER (WHERE n.family = 'o' AND n.qualifier = 'et') AS o_et,
         max(n.number) FILTER (WHERE n.family = 'o' AND n.qualifier = 'um') AS o_um
  FROM numbers n JOIN split s USING (row_key)
  WHERE s.ts IS NOT NULL
  GROUP BY s.row_key, s.site, s.ts, s.ms
)
