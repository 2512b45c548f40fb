WITH f AS (SELECT country_code, ts, max(forecasted_load) AS v FROM load_forecast WHERE ts IS NOT NULL AND forecasted_load IS NOT NULL GROUP BY country_code, ts),
w AS (SELECT country_code, ts, max(solar) AS solar, max(wind_offshore) AS off, max(wind_onshore) AS onw
      FROM wind_and_solar_forecast WHERE ts IS NOT NULL GROUP BY ALL)
SELECT f.country_code, f.ts, f.v AS load, coalesce(solar, 0) + coalesce(off, 0) + coalesce(onw, 0) AS renewables,
       f.v - (coalesce(solar, 0) + coalesce(off, 0) + coalesce(onw, 0)) AS residual,
       (solar IS NULL AND off IS NULL AND onw IS NULL) AS renewables_missing
FROM f LEFT JOIN w USING (country_code, ts)
