WITH a AS (SELECT country_code, ts, max(actual_load) AS v FROM actual_load WHERE ts IS NOT NULL AND actual_load IS NOT NULL GROUP BY country_code, ts),
h AS (SELECT *, (24 * ((dayofweek(timezone('UTC', ts)) + 6) % 7) + hour(timezone('UTC', ts)))::INTEGER AS hour_of_week FROM a),
b AS (SELECT *, avg(v) OVER (PARTITION BY country_code, hour_of_week) AS baseline_mean,
             stddev_pop(v) OVER (PARTITION BY country_code, hour_of_week) AS sd FROM h)
SELECT country_code, ts, v AS actual_load, hour_of_week, baseline_mean, (v - baseline_mean) / sd AS z
FROM b WHERE sd > 0 AND abs((v - baseline_mean) / sd) > 4
