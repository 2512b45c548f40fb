SELECT 'actual_load' AS feed, country_code, make_date(year, month, day) AS logical_date, ts, count(*) AS n_rows FROM actual_load
  WHERE ts IS NOT NULL AND (ts < timezone('UTC', CAST(make_date(year, month, day) + 0 AS TIMESTAMP))
                         OR ts >= timezone('UTC', CAST(make_date(year, month, day) + 1 AS TIMESTAMP)))
  GROUP BY ALL
  UNION ALL SELECT 'load_forecast' AS feed, country_code, make_date(year, month, day) AS logical_date, ts, count(*) AS n_rows FROM load_forecast
  WHERE ts IS NOT NULL AND (ts < timezone('UTC', CAST(make_date(year, month, day) + 1 AS TIMESTAMP))
                         OR ts >= timezone('UTC', CAST(make_date(year, month, day) + 2 AS TIMESTAMP)))
  GROUP BY ALL
  UNION ALL SELECT 'wind_and_solar_forecast' AS feed, country_code, make_date(year, month, day) AS logical_date, ts, count(*) AS n_rows FROM wind_and_solar_forecast
  WHERE ts IS NOT NULL AND (ts < timezone('UTC', CAST(make_date(year, month, day) + 1 AS TIMESTAMP))
                         OR ts >= timezone('UTC', CAST(make_date(year, month, day) + 2 AS TIMESTAMP)))
  GROUP BY ALL
  UNION ALL SELECT 'generation' AS feed, country_code, make_date(year, month, day) AS logical_date, ts, count(*) AS n_rows FROM generation
  WHERE ts IS NOT NULL AND (ts < timezone('UTC', CAST(make_date(year, month, day) + 0 AS TIMESTAMP))
                         OR ts >= timezone('UTC', CAST(make_date(year, month, day) + 1 AS TIMESTAMP)))
  GROUP BY ALL
