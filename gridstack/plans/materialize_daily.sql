SELECT DISTINCT country_code, ts, actual_load, CAST(timezone('UTC', ts) AS DATE) AS ts_day FROM actual_load
