WITH f AS (SELECT fetch_id, any_value(feed) AS feed FROM fetches GROUP BY fetch_id),
r AS (SELECT f.feed, r.fetch_id, lower(trim(regexp_replace(label, '\s+', ' ', 'g'))) AS label_norm, r.metric,
             CASE f.feed
             WHEN 'actual_load' THEN lower(trim(regexp_replace(label, '\s+', ' ', 'g'))) = 'actual load'
             WHEN 'load_forecast' THEN lower(trim(regexp_replace(label, '\s+', ' ', 'g'))) = 'forecasted load'
             WHEN 'wind_and_solar_forecast' THEN lower(trim(regexp_replace(label, '\s+', ' ', 'g'))) IN ('solar', 'wind offshore', 'wind onshore')
             WHEN 'generation' THEN coalesce(regexp_replace(regexp_replace(lower(label), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') || '_' || regexp_replace(regexp_replace(lower(metric), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') IN ('biomass_actual_aggregated',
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
                'wind_onshore_actual_consumption'), false)
           END AS known
      FROM readings r JOIN f USING (fetch_id))
SELECT feed, label_norm, metric, count(*) AS n_rows, count(DISTINCT fetch_id) AS n_fetches
FROM r WHERE NOT known GROUP BY feed, label_norm, metric
