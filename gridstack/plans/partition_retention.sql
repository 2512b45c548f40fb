SELECT ts, country_code, actual_load, year, month, day FROM actual_load
WHERE make_date(year, month, day) >= DATE '2024-04-01' - 30
