WITH a AS (SELECT country_code, ts, max(actual_load) AS v FROM actual_load
           WHERE ts IS NOT NULL AND actual_load IS NOT NULL GROUP BY country_code, ts),
t AS (SELECT DISTINCT country_code, ts FROM actual_load WHERE ts IS NOT NULL),
p AS (SELECT country_code, ts, lag(ts) OVER (PARTITION BY country_code ORDER BY ts) AS pts FROM t),
d AS (SELECT country_code, floor((epoch_us(ts) - epoch_us(pts)) / 60000000)::BIGINT AS d, count(*) AS c
      FROM p WHERE pts IS NOT NULL GROUP BY ALL),
res AS (SELECT country_code, arg_max(d, (c, -d)) AS r FROM d GROUP BY ALL),
s AS (SELECT country_code, ts, v,
             lag(ts) OVER (PARTITION BY country_code ORDER BY ts) AS pts,
             lag(v) OVER (PARTITION BY country_code ORDER BY ts) AS pv FROM a),
f AS (SELECT s.*, res.r FROM s JOIN res USING (country_code)
      WHERE res.r IS NOT NULL AND s.pts IS NOT NULL
        AND epoch_us(s.ts) - epoch_us(s.pts) > res.r * 60000000
        AND epoch_us(s.ts) - epoch_us(s.pts) <= 6 * 3600000000),
x AS (SELECT country_code, pts, ts, pv, v,
             unnest(generate_series(pts + to_minutes(r), ts - INTERVAL 1 MICROSECOND, to_minutes(r))) AS slot FROM f)
SELECT country_code, ts, v AS actual_load, false AS filled FROM a
UNION ALL
SELECT country_code, slot, pv + (v - pv) * (epoch_us(slot) - epoch_us(pts)) / (epoch_us(ts) - epoch_us(pts)), true FROM x
