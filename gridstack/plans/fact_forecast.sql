WITH l AS (SELECT DISTINCT country_code, ts, forecasted_load FROM load_forecast),
     w AS (SELECT DISTINCT country_code, ts, solar, wind_offshore, wind_onshore FROM wind_and_solar_forecast)
SELECT l.country_code, l.ts, l.forecasted_load AS load, w.solar, w.wind_offshore, w.wind_onshore
FROM l LEFT JOIN w ON l.country_code = w.country_code AND l.ts = w.ts
