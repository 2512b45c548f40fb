WITH t AS (SELECT DISTINCT 'actual_load' AS feed, country_code, ts FROM actual_load WHERE ts IS NOT NULL
  UNION ALL SELECT DISTINCT 'load_forecast' AS feed, country_code, ts FROM load_forecast WHERE ts IS NOT NULL
  UNION ALL SELECT DISTINCT 'wind_and_solar_forecast' AS feed, country_code, ts FROM wind_and_solar_forecast WHERE ts IS NOT NULL
  UNION ALL SELECT DISTINCT 'generation' AS feed, country_code, ts FROM generation WHERE ts IS NOT NULL),
p AS (SELECT feed, country_code, ts, lag(ts) OVER (PARTITION BY feed, country_code ORDER BY ts) AS pts FROM t),
d AS (SELECT feed, country_code, floor((epoch_us(ts) - epoch_us(pts)) / 60000000)::BIGINT AS d, count(*) AS c
      FROM p WHERE pts IS NOT NULL GROUP BY ALL),
b AS (SELECT feed, country_code, arg_max(d, (c, -d)) AS r FROM d GROUP BY ALL),
res AS (SELECT feed, country_code, b.r AS resolution_minutes, count(*) AS n_ts
        FROM t LEFT JOIN b USING (feed, country_code) GROUP BY feed, country_code, b.r)
SELECT p.feed, p.country_code, p.pts + to_minutes(res.resolution_minutes) AS gap_start,
       p.ts - to_minutes(res.resolution_minutes) AS gap_end,
       (floor((epoch_us(p.ts) - epoch_us(p.pts)) / (res.resolution_minutes * 60000000)) - 1)::BIGINT AS missing_slots
FROM p JOIN res USING (feed, country_code)
WHERE res.resolution_minutes IS NOT NULL AND p.pts IS NOT NULL
  AND epoch_us(p.ts) - epoch_us(p.pts) > res.resolution_minutes * 60000000
