WITH a AS (SELECT country_code, ts, max(actual_load) AS v FROM actual_load WHERE ts IS NOT NULL AND actual_load IS NOT NULL GROUP BY country_code, ts)
SELECT split_part(country_code, '_', 1) AS country, ts, sum(v) AS total_mw, count(*) AS n_zones FROM a GROUP BY ALL
