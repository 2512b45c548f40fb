WITH z AS (SELECT DISTINCT country_code, unnest(feeds) AS feed FROM zones WHERE enabled),
d AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS logical_date),
g AS (SELECT z.feed, z.country_code, d.logical_date,
             CASE WHEN z.feed IN ('load_forecast', 'wind_and_solar_forecast') THEN 1 ELSE 0 END AS off
      FROM z CROSS JOIN d
      WHERE z.feed IN ('actual_load', 'load_forecast', 'wind_and_solar_forecast', 'generation'))
SELECT feed, country_code, logical_date,
       timezone('UTC', CAST(logical_date + off AS TIMESTAMP)) AS window_start,
       timezone('UTC', CAST(logical_date + off + 1 AS TIMESTAMP)) AS window_end
FROM g
