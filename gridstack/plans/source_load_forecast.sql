SELECT country_code, ts, forecasted_load, make_timestamp(year, month, day, 0, 0, 0) AS import_date
FROM load_forecast
