WITH t AS (
  SELECT 1 AS seq, 'actual_load' AS table_name, 'ts' AS column_name, count(*) FILTER (WHERE ts IS NULL) AS failures FROM actual_load
  UNION ALL SELECT 2, 'actual_load', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM actual_load
  UNION ALL SELECT 3, 'actual_load', 'actual_load', count(*) FILTER (WHERE actual_load IS NULL) FROM actual_load
  UNION ALL SELECT 4, 'load_forecast', 'ts', count(*) FILTER (WHERE ts IS NULL) FROM load_forecast
  UNION ALL SELECT 5, 'load_forecast', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM load_forecast
  UNION ALL SELECT 6, 'wind_and_solar_forecast', 'ts', count(*) FILTER (WHERE ts IS NULL) FROM wind_and_solar_forecast
  UNION ALL SELECT 7, 'wind_and_solar_forecast', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM wind_and_solar_forecast
  UNION ALL SELECT 8, 'generation', 'ts', count(*) FILTER (WHERE ts IS NULL) FROM generation
  UNION ALL SELECT 9, 'generation', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM generation
)
SELECT seq::INTEGER AS seq, table_name, column_name, failures::BIGINT AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM t ORDER BY seq
