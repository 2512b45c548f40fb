WITH a AS (SELECT country_code, ts, max(actual_load) AS v FROM actual_load WHERE ts IS NOT NULL AND actual_load IS NOT NULL GROUP BY country_code, ts)
SELECT country_code, CAST(timezone('UTC', ts) AS DATE) AS data_date, count(*) AS n, max(v) AS peak_mw,
       arg_min(ts, (-v, ts)) AS peak_ts, min(v) AS min_mw, avg(v) AS mean_mw
FROM a GROUP BY country_code, CAST(timezone('UTC', ts) AS DATE)
