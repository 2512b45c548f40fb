WITH z AS (SELECT DISTINCT country_code, unnest(feeds) AS feed FROM zones WHERE enabled),
d AS (SELECT CAST(unnest(generate_series(DATE '2024-03-25', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS logical_date),
g AS (SELECT z.feed, z.country_code, d.logical_date FROM z CROSS JOIN d
      WHERE z.feed IN ('load_forecast', 'wind_and_solar_forecast')),
u AS (SELECT DISTINCT 'load_forecast' AS feed, country_code, make_date(year, month, day) AS logical_date FROM load_forecast
      UNION ALL
      SELECT DISTINCT 'wind_and_solar_forecast', country_code, make_date(year, month, day) FROM wind_and_solar_forecast)
SELECT g.feed, g.country_code, g.logical_date,
       timezone('UTC', CAST(g.logical_date + 1 AS TIMESTAMP)) AS window_start,
       timezone('UTC', CAST(g.logical_date + 2 AS TIMESTAMP)) AS window_end
FROM g WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.feed = g.feed AND u.country_code = g.country_code
                                          AND u.logical_date = g.logical_date)
