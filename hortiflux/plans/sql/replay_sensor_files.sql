-- with: _files
SELECT file_path, folder AS msg_key,
       CAST(row_number() OVER (PARTITION BY folder ORDER BY file_number, file_name) - 1 AS BIGINT) AS seq,
       file_number, content AS payload
FROM scanned WHERE status = 'ok'
