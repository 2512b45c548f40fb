SELECT 'actual_load' AS feed, country_code, make_date(year, month, day) AS logical_date, count(*) AS n_rows, count(DISTINCT ts) AS n_ts,
         min(ts) AS min_ts, max(ts) AS max_ts, count(*) FILTER (WHERE ts IS NULL) AS null_ts,
         count(*) FILTER (WHERE actual_load IS NULL) AS null_measure_rows
  FROM actual_load GROUP BY country_code, year, month, day
  UNION ALL SELECT 'load_forecast' AS feed, country_code, make_date(year, month, day) AS logical_date, count(*) AS n_rows, count(DISTINCT ts) AS n_ts,
         min(ts) AS min_ts, max(ts) AS max_ts, count(*) FILTER (WHERE ts IS NULL) AS null_ts,
         count(*) FILTER (WHERE forecasted_load IS NULL) AS null_measure_rows
  FROM load_forecast GROUP BY country_code, year, month, day
  UNION ALL SELECT 'wind_and_solar_forecast' AS feed, country_code, make_date(year, month, day) AS logical_date, count(*) AS n_rows, count(DISTINCT ts) AS n_ts,
         min(ts) AS min_ts, max(ts) AS max_ts, count(*) FILTER (WHERE ts IS NULL) AS null_ts,
         count(*) FILTER (WHERE solar IS NULL OR wind_offshore IS NULL OR wind_onshore IS NULL) AS null_measure_rows
  FROM wind_and_solar_forecast GROUP BY country_code, year, month, day
  UNION ALL SELECT 'generation' AS feed, country_code, make_date(year, month, day) AS logical_date, count(*) AS n_rows, count(DISTINCT ts) AS n_ts,
         min(ts) AS min_ts, max(ts) AS max_ts, count(*) FILTER (WHERE ts IS NULL) AS null_ts,
         count(*) FILTER (WHERE biomass_actual_aggregated IS NULL AND fossil_brown_coal_lignite_actual_aggregated IS NULL AND fossil_gas_actual_aggregated IS NULL AND fossil_hard_coal_actual_aggregated IS NULL AND fossil_oil_actual_aggregated IS NULL AND geothermal_actual_aggregated IS NULL AND hydro_pumped_storage_actual_aggregated IS NULL AND hydro_pumped_storage_actual_consumption IS NULL AND hydro_run_of_river_and_poundage_actual_aggregated IS NULL AND hydro_water_reservoir_actual_aggregated IS NULL AND nuclear_actual_aggregated IS NULL AND other_actual_aggregated IS NULL AND other_renewable_actual_aggregated IS NULL AND solar_actual_aggregated IS NULL AND solar_actual_consumption IS NULL AND waste_actual_aggregated IS NULL AND wind_offshore_actual_aggregated IS NULL AND wind_onshore_actual_aggregated IS NULL AND wind_onshore_actual_consumption IS NULL) AS null_measure_rows
  FROM generation GROUP BY country_code, year, month, day
