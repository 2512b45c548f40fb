WITH f AS (SELECT fetch_id, any_value(feed) AS feed, any_value(country_code) AS country_code,
                 any_value(logical_date) AS logical_date, any_value(fetched_at) AS fetched_at,
                 any_value(status) AS status
          FROM fetches GROUP BY fetch_id),
w AS (SELECT * FROM (
        SELECT fetch_id, feed, country_code, logical_date,
               row_number() OVER (PARTITION BY feed, country_code, logical_date
                                  ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM f WHERE status = 'ok' AND feed = 'actual_load') WHERE rn = 1),
r AS (SELECT w.country_code, w.logical_date, r.ts, r.label, r.metric,
             CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value
      FROM readings r JOIN w USING (fetch_id)),
m AS (SELECT *, lower(trim(regexp_replace(label, '\s+', ' ', 'g'))) AS m FROM r)
SELECT ts, country_code,
       max(CASE WHEN m = 'actual load' THEN value END) AS actual_load,
       year(logical_date)::INTEGER AS year, month(logical_date)::INTEGER AS month, day(logical_date)::INTEGER AS day
FROM m WHERE m IN ('actual load')
GROUP BY country_code, logical_date, ts
