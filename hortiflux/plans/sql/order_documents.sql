-- with: _files
SELECT folder, file_name, file_number,
       CAST(row_number() OVER (PARTITION BY folder ORDER BY file_number, file_name) AS BIGINT) AS position
FROM scanned WHERE file_number IS NOT NULL
