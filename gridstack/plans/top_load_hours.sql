WITH a AS (SELECT country_code, ts, max(actual_load) AS v FROM actual_load WHERE ts IS NOT NULL AND actual_load IS NOT NULL GROUP BY country_code, ts),
r AS (SELECT country_code, row_number() OVER (PARTITION BY country_code ORDER BY v DESC, ts ASC) AS rank, ts, v FROM a)
SELECT country_code, rank::INTEGER AS rank, ts, v AS actual_load FROM r WHERE rank <= 10
