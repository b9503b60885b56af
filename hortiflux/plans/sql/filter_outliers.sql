-- with: _decoded, _daily_scored
SELECT site, ts, int_temp AS value FROM resolved WHERE int_temp_flag = 1
