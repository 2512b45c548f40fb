WITH t AS (SELECT DISTINCT 'actual_load' AS feed, country_code, ts FROM actual_load WHERE ts IS NOT NULL
  UNION ALL SELECT DISTINCT 'load_forecast' AS feed, country_code, ts FROM load_forecast WHERE ts IS NOT NULL
  UNION ALL SELECT DISTINCT 'wind_and_solar_forecast' AS feed, country_code, ts FROM wind_and_solar_forecast WHERE ts IS NOT NULL
  UNION ALL SELECT DISTINCT 'generation' AS feed, country_code, ts FROM generation WHERE ts IS NOT NULL),
p AS (SELECT feed, country_code, ts, lag(ts) OVER (PARTITION BY feed, country_code ORDER BY ts) AS pts FROM t),
d AS (SELECT feed, country_code, floor((epoch_us(ts) - epoch_us(pts)) / 60000000)::BIGINT AS d, count(*) AS c
      FROM p WHERE pts IS NOT NULL GROUP BY ALL),
b AS (SELECT feed, country_code, arg_max(d, (c, -d)) AS r FROM d GROUP BY ALL),
res AS (SELECT feed, country_code, b.r AS resolution_minutes, count(*) AS n_ts
        FROM t LEFT JOIN b USING (feed, country_code) GROUP BY feed, country_code, b.r),
pr AS (SELECT feed, country_code, CAST(timezone('UTC', ts) AS DATE) AS data_date, count(*) AS present_slots FROM t GROUP BY ALL),
sp AS (SELECT feed, country_code, min(data_date) AS lo, max(data_date) AS hi FROM pr GROUP BY ALL),
dd AS (SELECT feed, country_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS data_date FROM sp)
SELECT dd.feed, dd.country_code, dd.data_date, (1440 // res.resolution_minutes)::BIGINT AS expected_slots,
       coalesce(pr.present_slots, 0)::BIGINT AS present_slots,
       ((1440 // res.resolution_minutes) - coalesce(pr.present_slots, 0))::BIGINT AS missing_slots
FROM dd JOIN res USING (feed, country_code) LEFT JOIN pr USING (feed, country_code, data_date)
WHERE res.resolution_minutes IS NOT NULL
