SELECT ts, country_code, actual_load, year, month, day FROM actual_load
