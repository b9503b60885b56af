-- with: _store
SELECT row_key,
       site,
       ts,
       d_it AS ext_temp,
       d_et AS int_temp,
       d_um AS int_hum,
       CAST(CASE WHEN o_it IS NOT NULL AND o_it <> 0 THEN 1 ELSE 0 END AS INTEGER) AS ext_temp_flag,
       CAST(CASE WHEN o_et IS NOT NULL AND o_et <> 0 THEN 1 ELSE 0 END AS INTEGER) AS int_temp_flag,
       CAST(CASE WHEN o_um IS NOT NULL AND o_um <> 0 THEN 1 ELSE 0 END AS INTEGER) AS int_hum_flag,
       CASE WHEN o_it IS NOT NULL AND o_it <> 0 THEN o_it + 0.0 ELSE 0.0 END AS ext_temp_masked,
       CASE WHEN o_et IS NOT NULL AND o_et <> 0 THEN o_et + 0.0 ELSE 0.0 END AS int_temp_masked,
       CASE WHEN o_um IS NOT NULL AND o_um <> 0 THEN o_um + 0.0 ELSE 0.0 END AS int_hum_masked
FROM decoded_cells
