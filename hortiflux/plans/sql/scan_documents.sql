-- with: _files
SELECT file_path, folder, file_name, file_number, status, content FROM scanned
