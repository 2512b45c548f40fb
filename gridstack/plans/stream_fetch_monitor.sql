WITH f AS (SELECT fetch_id, any_value(feed) AS feed, any_value(country_code) AS country_code,
                 any_value(fetched_at) AS fetched_at, any_value(status) AS status
          FROM fetches GROUP BY fetch_id)
SELECT feed, country_code, count(*) AS calls, count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'no_data') AS no_data, max(fetched_at) AS last_fetched_at,
       arg_max(status, (fetched_at, fetch_id)) AS last_status
FROM f GROUP BY feed, country_code
