WITH fr AS (
  SELECT 1 AS seq, 'actual_load' AS t, max(make_date(year, month, day)) AS d FROM actual_load
  UNION ALL SELECT 2, 'load_forecast', max(make_date(year, month, day)) FROM load_forecast
  UNION ALL SELECT 3, 'wind_and_solar_forecast', max(make_date(year, month, day)) FROM wind_and_solar_forecast
  UNION ALL SELECT 4, 'generation', max(make_date(year, month, day)) FROM generation
), fs AS (
  SELECT seq, t, (epoch(TIMESTAMP '2024-04-01 07:00:00') - epoch(CAST(d AS TIMESTAMP))) / 3600.0 AS age FROM fr
), f AS (
  SELECT seq, 'freshness' AS "check", t AS target,
         CASE WHEN age IS NULL THEN 'error' WHEN age <= 24 THEN 'pass' WHEN age <= 48 THEN 'warn' ELSE 'error' END AS status,
         CAST(NULL AS BIGINT) AS failures FROM fs
), nn AS (
  SELECT 5 AS seq, 'actual_load.ts' AS target, count(*) FILTER (WHERE ts IS NULL) AS n FROM actual_load
  UNION ALL SELECT 6, 'actual_load.country_code', count(*) FILTER (WHERE country_code IS NULL) FROM actual_load
  UNION ALL SELECT 7, 'actual_load.actual_load', count(*) FILTER (WHERE actual_load IS NULL) FROM actual_load
  UNION ALL SELECT 8, 'load_forecast.ts', count(*) FILTER (WHERE ts IS NULL) FROM load_forecast
  UNION ALL SELECT 9, 'load_forecast.country_code', count(*) FILTER (WHERE country_code IS NULL) FROM load_forecast
  UNION ALL SELECT 10, 'wind_and_solar_forecast.ts', count(*) FILTER (WHERE ts IS NULL) FROM wind_and_solar_forecast
  UNION ALL SELECT 11, 'wind_and_solar_forecast.country_code', count(*) FILTER (WHERE country_code IS NULL) FROM wind_and_solar_forecast
  UNION ALL SELECT 12, 'generation.ts', count(*) FILTER (WHERE ts IS NULL) FROM generation
  UNION ALL SELECT 13, 'generation.country_code', count(*) FILTER (WHERE country_code IS NULL) FROM generation
), n AS (
  SELECT seq, 'not_null' AS "check", target, CASE WHEN n = 0 THEN 'pass' ELSE 'fail' END AS status, n::BIGINT AS failures FROM nn
), gate AS (
  SELECT (SELECT count(*) FROM f WHERE status = 'error') + (SELECT count(*) FROM n WHERE status = 'fail') AS bad
), m AS (
  SELECT 13 + i AS seq, 'model' AS "check", name AS target FROM (VALUES
    (1, 'stg_actual_load'), (2, 'stg_load_forecast'), (3, 'stg_wind_and_solar_forecast'), (4, 'stg_generation'),
    (5, 'fct_actual_load'), (6, 'fct_forecast'), (7, 'fct_generation'), (8, 'dim_date')) v(i, name)
)
SELECT seq::INTEGER AS seq, "check", target, status, failures FROM f
UNION ALL SELECT seq::INTEGER, "check", target, status, failures FROM n
UNION ALL SELECT seq::INTEGER, "check", target, CASE WHEN (SELECT bad FROM gate) > 0 THEN 'skipped' ELSE 'success' END,
                 CAST(NULL AS BIGINT) FROM m
