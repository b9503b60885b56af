-- with: _decoded, _daily_scored
SELECT site, day, n, ext_temp_n, ext_temp_mean, ext_temp_var, ext_temp_std, ext_temp_lower, ext_temp_upper, int_temp_n, int_temp_mean, int_temp_var, int_temp_std, int_temp_lower, int_temp_upper, int_hum_n, int_hum_mean, int_hum_var, int_hum_std, int_hum_lower, int_hum_upper FROM daily_bounds
