SELECT country_code, ts, actual_load, make_timestamp(year, month, day, 0, 0, 0) AS import_date
FROM actual_load
