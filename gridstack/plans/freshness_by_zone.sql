WITH z AS (SELECT DISTINCT country_code, unnest(feeds) AS feed FROM zones WHERE enabled),
n AS (SELECT 'actual_load' AS feed, country_code, max(make_date(year, month, day)) AS d FROM actual_load GROUP BY country_code
  UNION ALL SELECT 'load_forecast' AS feed, country_code, max(make_date(year, month, day)) AS d FROM load_forecast GROUP BY country_code
  UNION ALL SELECT 'wind_and_solar_forecast' AS feed, country_code, max(make_date(year, month, day)) AS d FROM wind_and_solar_forecast GROUP BY country_code
  UNION ALL SELECT 'generation' AS feed, country_code, max(make_date(year, month, day)) AS d FROM generation GROUP BY country_code),
j AS (SELECT z.feed, z.country_code, timezone('UTC', CAST(n.d AS TIMESTAMP)) AS newest_import,
             (epoch(TIMESTAMP '2024-04-01 07:00:00') - epoch(CAST(n.d AS TIMESTAMP))) / 3600.0 AS age_hours
      FROM z LEFT JOIN n USING (feed, country_code)
      WHERE z.feed IN ('actual_load', 'load_forecast', 'wind_and_solar_forecast', 'generation'))
SELECT feed, country_code, newest_import, age_hours,
       CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM j
