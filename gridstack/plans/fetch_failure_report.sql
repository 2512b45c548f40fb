WITH f AS (SELECT fetch_id, any_value(feed) AS feed, any_value(country_code) AS country_code,
                 any_value(logical_date) AS logical_date, any_value(fetched_at) AS fetched_at,
                 any_value(status) AS status, any_value(error_text) AS error_text
          FROM fetches GROUP BY fetch_id),
le AS (SELECT * FROM (SELECT feed, country_code, fetched_at, error_text,
              row_number() OVER (PARTITION BY feed, country_code ORDER BY fetched_at DESC, fetch_id DESC) AS rn
       FROM f WHERE status = 'error') WHERE rn = 1),
u AS (SELECT feed, country_code, logical_date, bool_or(status = 'ok') AS ok FROM f GROUP BY ALL),
n AS (SELECT feed, country_code, count(*) FILTER (WHERE NOT ok) AS units_never_ok FROM u GROUP BY ALL),
c AS (SELECT feed, country_code, count(*) AS calls, count(*) FILTER (WHERE status = 'error') AS errors,
             count(*) FILTER (WHERE status = 'no_data') AS no_data FROM f GROUP BY ALL)
SELECT c.feed, c.country_code, c.calls, c.errors, c.no_data, (c.errors + c.no_data) / c.calls AS failure_rate,
       le.fetched_at AS last_error_at, le.error_text AS last_error_text, n.units_never_ok
FROM c JOIN n USING (feed, country_code) LEFT JOIN le USING (feed, country_code)
