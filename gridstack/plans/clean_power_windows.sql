-- Every hour joined with the three after it.
WITH k AS (SELECT country_code, ts,
  max(CASE WHEN isfinite(biomass_actual_aggregated) THEN biomass_actual_aggregated END) AS biomass_actual_aggregated,
  max(CASE WHEN isfinite(fossil_brown_coal_lignite_actual_aggregated) THEN fossil_brown_coal_lignite_actual_aggregated END) AS fossil_brown_coal_lignite_actual_aggregated,
  max(CASE WHEN isfinite(fossil_gas_actual_aggregated) THEN fossil_gas_actual_aggregated END) AS fossil_gas_actual_aggregated,
  max(CASE WHEN isfinite(fossil_hard_coal_actual_aggregated) THEN fossil_hard_coal_actual_aggregated END) AS fossil_hard_coal_actual_aggregated,
  max(CASE WHEN isfinite(fossil_oil_actual_aggregated) THEN fossil_oil_actual_aggregated END) AS fossil_oil_actual_aggregated,
  max(CASE WHEN isfinite(geothermal_actual_aggregated) THEN geothermal_actual_aggregated END) AS geothermal_actual_aggregated,
  max(CASE WHEN isfinite(hydro_pumped_storage_actual_aggregated) THEN hydro_pumped_storage_actual_aggregated END) AS hydro_pumped_storage_actual_aggregated,
  max(CASE WHEN isfinite(hydro_pumped_storage_actual_consumption) THEN hydro_pumped_storage_actual_consumption END) AS hydro_pumped_storage_actual_consumption,
  max(CASE WHEN isfinite(hydro_run_of_river_and_poundage_actual_aggregated) THEN hydro_run_of_river_and_poundage_actual_aggregated END) AS hydro_run_of_river_and_poundage_actual_aggregated,
  max(CASE WHEN isfinite(hydro_water_reservoir_actual_aggregated) THEN hydro_water_reservoir_actual_aggregated END) AS hydro_water_reservoir_actual_aggregated,
  max(CASE WHEN isfinite(nuclear_actual_aggregated) THEN nuclear_actual_aggregated END) AS nuclear_actual_aggregated,
  max(CASE WHEN isfinite(other_actual_aggregated) THEN other_actual_aggregated END) AS other_actual_aggregated,
  max(CASE WHEN isfinite(other_renewable_actual_aggregated) THEN other_renewable_actual_aggregated END) AS other_renewable_actual_aggregated,
  max(CASE WHEN isfinite(solar_actual_aggregated) THEN solar_actual_aggregated END) AS solar_actual_aggregated,
  max(CASE WHEN isfinite(solar_actual_consumption) THEN solar_actual_consumption END) AS solar_actual_consumption,
  max(CASE WHEN isfinite(waste_actual_aggregated) THEN waste_actual_aggregated END) AS waste_actual_aggregated,
  max(CASE WHEN isfinite(wind_offshore_actual_aggregated) THEN wind_offshore_actual_aggregated END) AS wind_offshore_actual_aggregated,
  max(CASE WHEN isfinite(wind_onshore_actual_aggregated) THEN wind_onshore_actual_aggregated END) AS wind_onshore_actual_aggregated,
  max(CASE WHEN isfinite(wind_onshore_actual_consumption) THEN wind_onshore_actual_consumption END) AS wind_onshore_actual_consumption
  FROM generation WHERE ts IS NOT NULL GROUP BY country_code, ts),
h AS (SELECT country_code, time_bucket(INTERVAL 1 HOUR, ts) AS h, avg(coalesce(biomass_actual_aggregated, 0) + coalesce(fossil_brown_coal_lignite_actual_aggregated, 0) + coalesce(fossil_gas_actual_aggregated, 0) + coalesce(fossil_hard_coal_actual_aggregated, 0) + coalesce(fossil_oil_actual_aggregated, 0) + coalesce(geothermal_actual_aggregated, 0) + coalesce(hydro_pumped_storage_actual_aggregated, 0) + coalesce(hydro_run_of_river_and_poundage_actual_aggregated, 0) + coalesce(hydro_water_reservoir_actual_aggregated, 0) + coalesce(nuclear_actual_aggregated, 0) + coalesce(other_actual_aggregated, 0) + coalesce(other_renewable_actual_aggregated, 0) + coalesce(solar_actual_aggregated, 0) + coalesce(waste_actual_aggregated, 0) + coalesce(wind_offshore_actual_aggregated, 0) + coalesce(wind_onshore_actual_aggregated, 0)) AS total,
  avg(1.1 * coalesce(fossil_brown_coal_lignite_actual_aggregated, 0) + 0.9 * coalesce(fossil_hard_coal_actual_aggregated, 0)
      + 0.7 * coalesce(fossil_oil_actual_aggregated, 0) + 0.4 * coalesce(fossil_gas_actual_aggregated, 0)) AS co2
  FROM k WHERE coalesce(biomass_actual_aggregated, fossil_brown_coal_lignite_actual_aggregated, fossil_gas_actual_aggregated, fossil_hard_coal_actual_aggregated, fossil_oil_actual_aggregated, geothermal_actual_aggregated, hydro_pumped_storage_actual_aggregated, hydro_pumped_storage_actual_consumption, hydro_run_of_river_and_poundage_actual_aggregated, hydro_water_reservoir_actual_aggregated, nuclear_actual_aggregated, other_actual_aggregated, other_renewable_actual_aggregated, solar_actual_aggregated, solar_actual_consumption, waste_actual_aggregated, wind_offshore_actual_aggregated, wind_onshore_actual_aggregated, wind_onshore_actual_consumption) IS NOT NULL GROUP BY ALL),
w AS (SELECT a.country_code, a.h AS start, sum(b.co2) / sum(b.total) AS intensity
  FROM h a JOIN h b ON a.country_code = b.country_code AND b.h BETWEEN a.h AND a.h + INTERVAL 3 HOUR
  GROUP BY a.country_code, a.h HAVING count(*) = 4 AND sum(b.total) > 0),
d AS (SELECT *, CAST(timezone('UTC', start) AS DATE) AS data_date, min(intensity) OVER (PARTITION BY country_code, CAST(timezone('UTC', start) AS DATE)) AS best FROM w)
SELECT country_code, data_date, min(start) FILTER (intensity <= best + 1e-9) AS window_start, min(intensity) AS intensity,
       max(intensity) AS worst_intensity, count(*) AS n_windows
FROM d GROUP BY country_code, data_date
