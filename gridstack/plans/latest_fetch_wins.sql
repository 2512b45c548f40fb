WITH f AS (SELECT fetch_id, any_value(feed) AS feed, any_value(country_code) AS country_code,
                 any_value(logical_date) AS logical_date, any_value(fetched_at) AS fetched_at,
                 any_value(status) AS status
          FROM fetches GROUP BY fetch_id),
w AS (SELECT * FROM (
        SELECT fetch_id, feed, country_code, logical_date,
               row_number() OVER (PARTITION BY feed, country_code, logical_date
                                  ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM f WHERE status = 'ok') WHERE rn = 1)
SELECT DISTINCT w.feed, w.country_code, w.logical_date, r.fetch_id, r.ts, r.label, r.metric, r.value
FROM readings r JOIN w USING (fetch_id)
