WITH a AS (SELECT country_code, ts, max(actual_load) AS v FROM actual_load WHERE ts IS NOT NULL AND actual_load IS NOT NULL GROUP BY country_code, ts), f AS (SELECT country_code, ts, max(forecasted_load) AS v FROM load_forecast WHERE ts IS NOT NULL AND forecasted_load IS NOT NULL GROUP BY country_code, ts), p AS (SELECT a.country_code, a.ts, a.v AS actual, f.v AS forecast FROM a JOIN f USING (country_code, ts)),
e AS (SELECT p.country_code, abs(p.forecast - p.actual) AS ef, abs(y.v - p.actual) AS ep
      FROM p JOIN a y ON y.country_code = p.country_code AND y.ts = p.ts - INTERVAL 24 HOURS)
SELECT country_code, count(*) AS n, avg(ef) AS mae_forecast, avg(ep) AS mae_persistence,
       CASE WHEN avg(ep) <> 0 THEN 1 - avg(ef) / avg(ep) END AS skill
FROM e GROUP BY ALL
