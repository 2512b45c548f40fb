WITH a AS (SELECT country_code, ts, max(actual_load) AS v FROM actual_load WHERE ts IS NOT NULL AND actual_load IS NOT NULL GROUP BY country_code, ts), f AS (SELECT country_code, ts, max(forecasted_load) AS v FROM load_forecast WHERE ts IS NOT NULL AND forecasted_load IS NOT NULL GROUP BY country_code, ts), p AS (SELECT a.country_code, a.ts, a.v AS actual, f.v AS forecast FROM a JOIN f USING (country_code, ts)),
s AS (SELECT country_code, count(*) AS n, regr_slope(actual, forecast) AS slope, regr_intercept(actual, forecast) AS intercept,
             var_pop(forecast) AS vx, var_pop(actual) AS vy, corr(actual, forecast) AS r FROM p GROUP BY ALL)
SELECT country_code, n, slope, intercept, CASE WHEN vy > 0 THEN r * r END AS r2 FROM s WHERE n >= 2 AND vx > 0
