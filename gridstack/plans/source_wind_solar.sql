SELECT country_code, ts, solar, wind_offshore, wind_onshore,
       make_timestamp(year, month, day, 0, 0, 0) AS import_date
FROM wind_and_solar_forecast
