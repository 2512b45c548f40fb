-- Runs of hours that end where the next hour isn't low.
WITH l AS (SELECT country_code, time_bucket(INTERVAL 1 HOUR, ts) AS h, avg(v) AS load_mw
           FROM (SELECT country_code, ts, max(actual_load) AS v FROM actual_load WHERE ts IS NOT NULL AND actual_load IS NOT NULL GROUP BY ALL) GROUP BY ALL),
g AS (SELECT country_code, ts, max(solar_actual_aggregated) AS s, max(wind_offshore_actual_aggregated) AS f, max(wind_onshore_actual_aggregated) AS o
      FROM generation WHERE ts IS NOT NULL GROUP BY ALL),
r AS (SELECT country_code, time_bucket(INTERVAL 1 HOUR, ts) AS h, avg(coalesce(s, 0) + coalesce(f, 0) + coalesce(o, 0)) AS renewable_mw
      FROM g WHERE coalesce(s, f, o) IS NOT NULL GROUP BY ALL),
low AS (SELECT * FROM l JOIN r USING (country_code, h) WHERE load_mw > 0 AND renewable_mw < 0.1 * load_mw),
firsts AS (SELECT country_code, h FROM low a WHERE NOT EXISTS (SELECT 1 FROM low b WHERE b.country_code = a.country_code AND b.h = a.h - INTERVAL 1 HOUR)),
runs AS (SELECT low.*, f.h AS start_hour FROM low ASOF JOIN firsts f ON low.country_code = f.country_code AND low.h >= f.h)
SELECT country_code, start_hour, max(h) + INTERVAL 1 HOUR AS end_hour, count(*) AS n_hours, sum(renewable_mw) / sum(load_mw) AS share,
       max(load_mw - renewable_mw) AS peak_residual_mw, sum(load_mw - renewable_mw) AS other_supply_mwh
FROM runs GROUP BY country_code, start_hour HAVING count(*) >= 24
