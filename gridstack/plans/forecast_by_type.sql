WITH l AS (SELECT DISTINCT country_code, ts, forecasted_load FROM load_forecast),
     w AS (SELECT DISTINCT country_code, ts, solar, wind_offshore, wind_onshore FROM wind_and_solar_forecast),
     f AS (SELECT l.country_code, l.ts, l.forecasted_load AS load, w.solar, w.wind_offshore, w.wind_onshore
           FROM l LEFT JOIN w ON l.country_code = w.country_code AND l.ts = w.ts)
SELECT country_code, ts, 'consumption' AS type, load FROM f
UNION ALL SELECT country_code, ts, 'solar', solar FROM f
UNION ALL SELECT country_code, ts, 'wind_offshore', wind_offshore FROM f
UNION ALL SELECT country_code, ts, 'wind_onshore', wind_onshore FROM f
ORDER BY ts NULLS FIRST, type, country_code
