WITH f AS (SELECT fetch_id, any_value(feed) AS feed, any_value(country_code) AS country_code,
                 any_value(logical_date) AS logical_date, any_value(fetched_at) AS fetched_at,
                 any_value(status) AS status, any_value(error_text) AS error_text
          FROM fetches GROUP BY fetch_id),
ok AS (SELECT * FROM (SELECT feed, country_code, logical_date, fetch_id,
         row_number() OVER (PARTITION BY feed, country_code, logical_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
       FROM f WHERE status = 'ok') WHERE rn = 1),
bad AS (SELECT * FROM (SELECT feed, country_code, logical_date, error_text,
         row_number() OVER (PARTITION BY feed, country_code, logical_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
       FROM f WHERE status <> 'ok') WHERE rn = 1),
u AS (SELECT DISTINCT feed, country_code, logical_date FROM f),
l AS (
  SELECT 'actual_load' AS feed, country_code, make_date(year, month, day) AS logical_date, count(*) AS n
  FROM (WITH f AS (SELECT fetch_id, any_value(feed) AS feed, any_value(country_code) AS country_code,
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
  ) GROUP BY ALL
  UNION ALL
  SELECT 'load_forecast' AS feed, country_code, make_date(year, month, day) AS logical_date, count(*) AS n
  FROM (WITH f AS (SELECT fetch_id, any_value(feed) AS feed, any_value(country_code) AS country_code,
                 any_value(logical_date) AS logical_date, any_value(fetched_at) AS fetched_at,
                 any_value(status) AS status
          FROM fetches GROUP BY fetch_id),
w AS (SELECT * FROM (
        SELECT fetch_id, feed, country_code, logical_date,
               row_number() OVER (PARTITION BY feed, country_code, logical_date
                                  ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM f WHERE status = 'ok' AND feed = 'load_forecast') WHERE rn = 1),
r AS (SELECT w.country_code, w.logical_date, r.ts, r.label, r.metric,
             CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value
      FROM readings r JOIN w USING (fetch_id)),
m AS (SELECT *, lower(trim(regexp_replace(label, '\s+', ' ', 'g'))) AS m FROM r)
SELECT ts, country_code,
       max(CASE WHEN m = 'forecasted load' THEN value END) AS forecasted_load,
       year(logical_date)::INTEGER AS year, month(logical_date)::INTEGER AS month, day(logical_date)::INTEGER AS day
FROM m WHERE m IN ('forecasted load')
GROUP BY country_code, logical_date, ts
  ) GROUP BY ALL
  UNION ALL
  SELECT 'wind_and_solar_forecast' AS feed, country_code, make_date(year, month, day) AS logical_date, count(*) AS n
  FROM (WITH f AS (SELECT fetch_id, any_value(feed) AS feed, any_value(country_code) AS country_code,
                 any_value(logical_date) AS logical_date, any_value(fetched_at) AS fetched_at,
                 any_value(status) AS status
          FROM fetches GROUP BY fetch_id),
w AS (SELECT * FROM (
        SELECT fetch_id, feed, country_code, logical_date,
               row_number() OVER (PARTITION BY feed, country_code, logical_date
                                  ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM f WHERE status = 'ok' AND feed = 'wind_and_solar_forecast') WHERE rn = 1),
r AS (SELECT w.country_code, w.logical_date, r.ts, r.label, r.metric,
             CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value
      FROM readings r JOIN w USING (fetch_id)),
m AS (SELECT *, lower(trim(regexp_replace(label, '\s+', ' ', 'g'))) AS m FROM r)
SELECT ts, country_code,
       max(CASE WHEN m = 'solar' THEN value END) AS solar,
       max(CASE WHEN m = 'wind offshore' THEN value END) AS wind_offshore,
       max(CASE WHEN m = 'wind onshore' THEN value END) AS wind_onshore,
       year(logical_date)::INTEGER AS year, month(logical_date)::INTEGER AS month, day(logical_date)::INTEGER AS day
FROM m WHERE m IN ('solar', 'wind offshore', 'wind onshore')
GROUP BY country_code, logical_date, ts
  ) GROUP BY ALL
  UNION ALL
  SELECT 'generation' AS feed, country_code, make_date(year, month, day) AS logical_date, count(*) AS n
  FROM (WITH f AS (SELECT fetch_id, any_value(feed) AS feed, any_value(country_code) AS country_code,
                 any_value(logical_date) AS logical_date, any_value(fetched_at) AS fetched_at,
                 any_value(status) AS status
          FROM fetches GROUP BY fetch_id),
w AS (SELECT * FROM (
        SELECT fetch_id, feed, country_code, logical_date,
               row_number() OVER (PARTITION BY feed, country_code, logical_date
                                  ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM f WHERE status = 'ok' AND feed = 'generation') WHERE rn = 1),
r AS (SELECT w.country_code, w.logical_date, r.ts, r.label, r.metric,
             CASE WHEN isnan(r.value) THEN NULL ELSE r.value END AS value
      FROM readings r JOIN w USING (fetch_id)),
m AS (SELECT *, regexp_replace(regexp_replace(lower(label), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') || '_' || regexp_replace(regexp_replace(lower(metric), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS m FROM r)
SELECT ts, country_code,
       max(CASE WHEN m = 'biomass_actual_aggregated' THEN value END) AS biomass_actual_aggregated,
       max(CASE WHEN m = 'fossil_brown_coal_lignite_actual_aggregated' THEN value END) AS fossil_brown_coal_lignite_actual_aggregated,
       max(CASE WHEN m = 'fossil_gas_actual_aggregated' THEN value END) AS fossil_gas_actual_aggregated,
       max(CASE WHEN m = 'fossil_hard_coal_actual_aggregated' THEN value END) AS fossil_hard_coal_actual_aggregated,
       max(CASE WHEN m = 'fossil_oil_actual_aggregated' THEN value END) AS fossil_oil_actual_aggregated,
       max(CASE WHEN m = 'geothermal_actual_aggregated' THEN value END) AS geothermal_actual_aggregated,
       max(CASE WHEN m = 'hydro_pumped_storage_actual_aggregated' THEN value END) AS hydro_pumped_storage_actual_aggregated,
       max(CASE WHEN m = 'hydro_pumped_storage_actual_consumption' THEN value END) AS hydro_pumped_storage_actual_consumption,
       max(CASE WHEN m = 'hydro_run_of_river_and_poundage_actual_aggregated' THEN value END) AS hydro_run_of_river_and_poundage_actual_aggregated,
       max(CASE WHEN m = 'hydro_water_reservoir_actual_aggregated' THEN value END) AS hydro_water_reservoir_actual_aggregated,
       max(CASE WHEN m = 'nuclear_actual_aggregated' THEN value END) AS nuclear_actual_aggregated,
       max(CASE WHEN m = 'other_actual_aggregated' THEN value END) AS other_actual_aggregated,
       max(CASE WHEN m = 'other_renewable_actual_aggregated' THEN value END) AS other_renewable_actual_aggregated,
       max(CASE WHEN m = 'solar_actual_aggregated' THEN value END) AS solar_actual_aggregated,
       max(CASE WHEN m = 'solar_actual_consumption' THEN value END) AS solar_actual_consumption,
       max(CASE WHEN m = 'waste_actual_aggregated' THEN value END) AS waste_actual_aggregated,
       max(CASE WHEN m = 'wind_offshore_actual_aggregated' THEN value END) AS wind_offshore_actual_aggregated,
       max(CASE WHEN m = 'wind_onshore_actual_aggregated' THEN value END) AS wind_onshore_actual_aggregated,
       max(CASE WHEN m = 'wind_onshore_actual_consumption' THEN value END) AS wind_onshore_actual_consumption,
       year(logical_date)::INTEGER AS year, month(logical_date)::INTEGER AS month, day(logical_date)::INTEGER AS day
FROM m WHERE m IN ('biomass_actual_aggregated',
                'fossil_brown_coal_lignite_actual_aggregated',
                'fossil_gas_actual_aggregated',
                'fossil_hard_coal_actual_aggregated',
                'fossil_oil_actual_aggregated',
                'geothermal_actual_aggregated',
                'hydro_pumped_storage_actual_aggregated',
                'hydro_pumped_storage_actual_consumption',
                'hydro_run_of_river_and_poundage_actual_aggregated',
                'hydro_water_reservoir_actual_aggregated',
                'nuclear_actual_aggregated',
                'other_actual_aggregated',
                'other_renewable_actual_aggregated',
                'solar_actual_aggregated',
                'solar_actual_consumption',
                'waste_actual_aggregated',
                'wind_offshore_actual_aggregated',
                'wind_onshore_actual_aggregated',
                'wind_onshore_actual_consumption')
GROUP BY country_code, logical_date, ts
  ) GROUP BY ALL
)
SELECT u.feed, u.country_code, u.logical_date,
       CASE WHEN ok.fetch_id IS NOT NULL THEN 'landed' ELSE 'failed' END AS outcome,
       ok.fetch_id AS winning_fetch_id, coalesce(l.n, 0)::BIGINT AS landed_rows, bad.error_text AS last_error_text
FROM u LEFT JOIN ok USING (feed, country_code, logical_date)
       LEFT JOIN bad USING (feed, country_code, logical_date)
       LEFT JOIN l USING (feed, country_code, logical_date)
