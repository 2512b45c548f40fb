WITH RECURSIVE a AS (SELECT country_code, ts, max(actual_load) AS v FROM actual_load WHERE ts IS NOT NULL AND actual_load IS NOT NULL GROUP BY country_code, ts),
o AS (SELECT country_code, ts, v, row_number() OVER (PARTITION BY country_code ORDER BY ts) AS i FROM a),
s AS (SELECT country_code, ts, v, i, v AS sm FROM o WHERE i = 1
      UNION ALL
      SELECT o.country_code, o.ts, o.v, o.i, 0.1 * o.v + 0.9 * s.sm FROM s JOIN o ON o.country_code = s.country_code AND o.i = s.i + 1)
SELECT country_code, ts, v AS actual_load, sm AS smoothed FROM s
