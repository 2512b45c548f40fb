SELECT DISTINCT country_code, ts, actual_load FROM actual_load
