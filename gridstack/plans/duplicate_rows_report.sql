WITH u AS (SELECT 'actual_load' AS feed, country_code, make_date(year, month, day) AS logical_date, sum(c) AS n_rows, count(*) AS n_distinct
  FROM (SELECT *, count(*) AS c FROM actual_load GROUP BY ALL) GROUP BY country_code, year, month, day
  UNION ALL SELECT 'load_forecast' AS feed, country_code, make_date(year, month, day) AS logical_date, sum(c) AS n_rows, count(*) AS n_distinct
  FROM (SELECT *, count(*) AS c FROM load_forecast GROUP BY ALL) GROUP BY country_code, year, month, day
  UNION ALL SELECT 'wind_and_solar_forecast' AS feed, country_code, make_date(year, month, day) AS logical_date, sum(c) AS n_rows, count(*) AS n_distinct
  FROM (SELECT *, count(*) AS c FROM wind_and_solar_forecast GROUP BY ALL) GROUP BY country_code, year, month, day
  UNION ALL SELECT 'generation' AS feed, country_code, make_date(year, month, day) AS logical_date, sum(c) AS n_rows, count(*) AS n_distinct
  FROM (SELECT *, count(*) AS c FROM generation GROUP BY ALL) GROUP BY country_code, year, month, day)
SELECT feed, country_code, logical_date, n_rows::BIGINT AS n_rows, n_distinct::BIGINT AS n_distinct,
       (n_rows - n_distinct)::BIGINT AS duplicate_rows FROM u WHERE n_rows > n_distinct
