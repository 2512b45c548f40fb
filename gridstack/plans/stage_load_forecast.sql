SELECT DISTINCT country_code, ts, forecasted_load FROM load_forecast
