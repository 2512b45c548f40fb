SELECT 'actual_load' AS feed, country_code, ts, count(*) AS n_rows
FROM (SELECT DISTINCT country_code, ts, actual_load FROM actual_load) GROUP BY country_code, ts HAVING count(*) > 1
UNION ALL
SELECT 'load_forecast', country_code, ts, count(*)
FROM (SELECT DISTINCT country_code, ts, forecasted_load FROM load_forecast) GROUP BY country_code, ts HAVING count(*) > 1
UNION ALL
SELECT 'wind_and_solar_forecast', country_code, ts, count(*)
FROM (SELECT DISTINCT country_code, ts, solar, wind_offshore, wind_onshore FROM wind_and_solar_forecast)
GROUP BY country_code, ts HAVING count(*) > 1
UNION ALL
SELECT 'generation', country_code, ts, count(*)
FROM (SELECT DISTINCT * EXCLUDE (year, month, day) FROM generation) GROUP BY country_code, ts HAVING count(*) > 1
