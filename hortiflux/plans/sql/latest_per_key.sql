-- with: _store
SELECT row_key, family, qualifier, cell_ts, value, versions FROM latest
