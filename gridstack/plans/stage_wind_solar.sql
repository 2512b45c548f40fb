SELECT DISTINCT country_code, ts, solar, wind_offshore, wind_onshore FROM wind_and_solar_forecast
