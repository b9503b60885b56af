-- with: _store
SELECT row_key, site, ts, d_it, d_et, d_um, o_it, o_et, o_um FROM decoded_cells
