WITH a AS (SELECT country_code, ts, max(actual_load) AS v FROM actual_load WHERE ts IS NOT NULL AND actual_load IS NOT NULL GROUP BY country_code, ts),
c AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2016-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
j AS (SELECT a.*, c.d FROM a JOIN c ON CAST(timezone('UTC', a.ts) AS DATE) = c.d)
SELECT country_code, year(d)::BIGINT AS calendar_year, month(d)::BIGINT AS calendar_month_number,
       strftime(min(d), '%B') AS month, 'Q' || quarter(min(d)) AS quarter,
       count(*) AS n, avg(v) AS mean_mw, max(v) AS max_mw
FROM j GROUP BY country_code, year(d), month(d)
