-- with: _store
SELECT row_key, site, ts, d_it, d_et, d_um, o_it, o_et, o_um FROM decoded_cells WHERE site = 'f1g1' AND ms >= 1744070400000 AND ms < 1744675200000 ORDER BY ts
