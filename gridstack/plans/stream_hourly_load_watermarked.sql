-- An hour's readings count until 25 hours after its start, and it is closed when any row lands later.
WITH a AS (SELECT *, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start FROM load_arrivals),
c AS (SELECT country_code, ts, hour_start, arg_max(actual_load, (landed_at, actual_load)) AS v FROM a
      WHERE actual_load IS NOT NULL AND NOT isnan(actual_load) AND landed_at <= hour_start + INTERVAL 25 HOUR GROUP BY ALL)
SELECT country_code, hour_start, avg(v) AS mean_mw, count(*) AS n_slots
FROM c WHERE (SELECT max(landed_at) FROM a) > hour_start + INTERVAL 25 HOUR GROUP BY ALL
