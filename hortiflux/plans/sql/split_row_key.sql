-- with: _store
SELECT row_key, site, ts FROM split
