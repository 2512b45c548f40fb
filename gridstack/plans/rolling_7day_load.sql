WITH a AS (SELECT country_code, ts, max(actual_load) AS v FROM actual_load WHERE ts IS NOT NULL AND actual_load IS NOT NULL GROUP BY country_code, ts),
d AS (SELECT country_code, CAST(timezone('UTC', ts) AS DATE) AS data_date, avg(v) AS daily_mean FROM a GROUP BY ALL)
SELECT x.country_code, x.data_date, x.daily_mean, avg(y.daily_mean) AS rolling_mean, count(*)::INTEGER AS n_days
FROM d x JOIN d y ON x.country_code = y.country_code AND y.data_date BETWEEN x.data_date - 6 AND x.data_date
GROUP BY x.country_code, x.data_date, x.daily_mean
