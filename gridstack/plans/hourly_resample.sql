WITH a AS (SELECT country_code, ts, max(actual_load) AS v FROM actual_load WHERE ts IS NOT NULL AND actual_load IS NOT NULL GROUP BY country_code, ts)
SELECT country_code, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start, avg(v) AS mean_mw, count(*) AS n_slots
FROM a GROUP BY ALL
