-- Landing files with their file number and status.
classified AS (
  SELECT file_path, folder, file_name, content,
         CASE WHEN regexp_matches(file_name, '^[\s\S]{5}([0-9]+)$')
              THEN TRY_CAST(regexp_extract(file_name, '^[\s\S]{5}([0-9]+)$', 1) AS BIGINT) END AS file_number
  FROM sensor_files
), scanned AS (
  SELECT *,
         CASE WHEN file_number IS NULL THEN 'bad_name'
              WHEN NOT coalesce(json_valid(content)
                                AND regexp_matches(content, '^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*$'), false)
              THEN 'unparsable'
              ELSE 'ok' END AS status
  FROM classified
)
