WITH a AS (SELECT country_code, ts, max(actual_load) AS v FROM actual_load WHERE ts IS NOT NULL AND actual_load IS NOT NULL GROUP BY country_code, ts), f AS (SELECT country_code, ts, max(forecasted_load) AS v FROM load_forecast WHERE ts IS NOT NULL AND forecasted_load IS NOT NULL GROUP BY country_code, ts), p AS (SELECT a.country_code, a.ts, a.v AS actual, f.v AS forecast FROM a JOIN f USING (country_code, ts))
SELECT country_code, hour(timezone('UTC', ts))::INTEGER AS hour, count(*) AS n, avg(abs(forecast - actual)) AS mae, avg(forecast - actual) AS bias,
       sqrt(avg((forecast - actual) * (forecast - actual))) AS rmse
FROM p GROUP BY ALL
