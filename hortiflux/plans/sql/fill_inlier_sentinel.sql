-- with: _decoded, _daily_scored
SELECT site, ts, CASE WHEN int_temp_flag = 1 THEN int_temp ELSE 100.0 END AS chart_value FROM resolved
