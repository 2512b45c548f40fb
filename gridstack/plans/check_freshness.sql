WITH n AS (
  SELECT 0 AS o, 'actual_load' AS table_name, max(make_date(year, month, day)) AS d FROM actual_load
  UNION ALL SELECT 1, 'load_forecast', max(make_date(year, month, day)) FROM load_forecast
  UNION ALL SELECT 2, 'wind_and_solar_forecast', max(make_date(year, month, day)) FROM wind_and_solar_forecast
  UNION ALL SELECT 3, 'generation', max(make_date(year, month, day)) FROM generation
), a AS (
  SELECT o, table_name, CAST(d AS TIMESTAMP) AS newest_import,
         (epoch(TIMESTAMP '2024-04-01 07:00:00') - epoch(CAST(d AS TIMESTAMP))) / 3600.0 AS age_hours
  FROM n
)
SELECT table_name, timezone('UTC', newest_import) AS newest_import, age_hours,
       CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours <= 24 THEN 'pass'
            WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM a ORDER BY o
