WITH g0 AS (SELECT country_code, ts, max(biomass_actual_aggregated) AS biomass_actual_aggregated, max(fossil_brown_coal_lignite_actual_aggregated) AS fossil_brown_coal_lignite_actual_aggregated, max(fossil_gas_actual_aggregated) AS fossil_gas_actual_aggregated, max(fossil_hard_coal_actual_aggregated) AS fossil_hard_coal_actual_aggregated, max(fossil_oil_actual_aggregated) AS fossil_oil_actual_aggregated, max(geothermal_actual_aggregated) AS geothermal_actual_aggregated, max(hydro_pumped_storage_actual_aggregated) AS hydro_pumped_storage_actual_aggregated, max(hydro_pumped_storage_actual_consumption) AS hydro_pumped_storage_actual_consumption, max(hydro_run_of_river_and_poundage_actual_aggregated) AS hydro_run_of_river_and_poundage_actual_aggregated, max(hydro_water_reservoir_actual_aggregated) AS hydro_water_reservoir_actual_aggregated, max(nuclear_actual_aggregated) AS nuclear_actual_aggregated, max(other_actual_aggregated) AS other_actual_aggregated, max(other_renewable_actual_aggregated) AS other_renewable_actual_aggregated, max(solar_actual_aggregated) AS solar_actual_aggregated, max(solar_actual_consumption) AS solar_actual_consumption, max(waste_actual_aggregated) AS waste_actual_aggregated, max(wind_offshore_actual_aggregated) AS wind_offshore_actual_aggregated, max(wind_onshore_actual_aggregated) AS wind_onshore_actual_aggregated, max(wind_onshore_actual_consumption) AS wind_onshore_actual_consumption FROM generation WHERE ts IS NOT NULL GROUP BY country_code, ts),
g AS (SELECT *, coalesce(biomass_actual_aggregated, 0) + coalesce(fossil_brown_coal_lignite_actual_aggregated, 0) + coalesce(fossil_gas_actual_aggregated, 0) + coalesce(fossil_hard_coal_actual_aggregated, 0) + coalesce(fossil_oil_actual_aggregated, 0) + coalesce(geothermal_actual_aggregated, 0) + coalesce(hydro_pumped_storage_actual_aggregated, 0) + coalesce(hydro_run_of_river_and_poundage_actual_aggregated, 0) + coalesce(hydro_water_reservoir_actual_aggregated, 0) + coalesce(nuclear_actual_aggregated, 0) + coalesce(other_actual_aggregated, 0) + coalesce(other_renewable_actual_aggregated, 0) + coalesce(solar_actual_aggregated, 0) + coalesce(waste_actual_aggregated, 0) + coalesce(wind_offshore_actual_aggregated, 0) + coalesce(wind_onshore_actual_aggregated, 0) AS total, coalesce(biomass_actual_aggregated, 0) + coalesce(geothermal_actual_aggregated, 0) + coalesce(hydro_run_of_river_and_poundage_actual_aggregated, 0) + coalesce(hydro_water_reservoir_actual_aggregated, 0) + coalesce(other_renewable_actual_aggregated, 0) + coalesce(solar_actual_aggregated, 0) + coalesce(wind_offshore_actual_aggregated, 0) + coalesce(wind_onshore_actual_aggregated, 0) AS renewable, coalesce(hydro_pumped_storage_actual_consumption, 0) + coalesce(solar_actual_consumption, 0) + coalesce(wind_onshore_actual_consumption, 0) AS consumption FROM g0 WHERE NOT (biomass_actual_aggregated IS NULL AND fossil_brown_coal_lignite_actual_aggregated IS NULL AND fossil_gas_actual_aggregated IS NULL AND fossil_hard_coal_actual_aggregated IS NULL AND fossil_oil_actual_aggregated IS NULL AND geothermal_actual_aggregated IS NULL AND hydro_pumped_storage_actual_aggregated IS NULL AND hydro_pumped_storage_actual_consumption IS NULL AND hydro_run_of_river_and_poundage_actual_aggregated IS NULL AND hydro_water_reservoir_actual_aggregated IS NULL AND nuclear_actual_aggregated IS NULL AND other_actual_aggregated IS NULL AND other_renewable_actual_aggregated IS NULL AND solar_actual_aggregated IS NULL AND solar_actual_consumption IS NULL AND waste_actual_aggregated IS NULL AND wind_offshore_actual_aggregated IS NULL AND wind_onshore_actual_aggregated IS NULL AND wind_onshore_actual_consumption IS NULL)),
l AS (SELECT country_code, ts, 'biomass_actual_aggregated' AS measure, biomass_actual_aggregated AS v FROM g0
  UNION ALL SELECT country_code, ts, 'fossil_brown_coal_lignite_actual_aggregated' AS measure, fossil_brown_coal_lignite_actual_aggregated AS v FROM g0
  UNION ALL SELECT country_code, ts, 'fossil_gas_actual_aggregated' AS measure, fossil_gas_actual_aggregated AS v FROM g0
  UNION ALL SELECT country_code, ts, 'fossil_hard_coal_actual_aggregated' AS measure, fossil_hard_coal_actual_aggregated AS v FROM g0
  UNION ALL SELECT country_code, ts, 'fossil_oil_actual_aggregated' AS measure, fossil_oil_actual_aggregated AS v FROM g0
  UNION ALL SELECT country_code, ts, 'geothermal_actual_aggregated' AS measure, geothermal_actual_aggregated AS v FROM g0
  UNION ALL SELECT country_code, ts, 'hydro_pumped_storage_actual_aggregated' AS measure, hydro_pumped_storage_actual_aggregated AS v FROM g0
  UNION ALL SELECT country_code, ts, 'hydro_pumped_storage_actual_consumption' AS measure, hydro_pumped_storage_actual_consumption AS v FROM g0
  UNION ALL SELECT country_code, ts, 'hydro_run_of_river_and_poundage_actual_aggregated' AS measure, hydro_run_of_river_and_poundage_actual_aggregated AS v FROM g0
  UNION ALL SELECT country_code, ts, 'hydro_water_reservoir_actual_aggregated' AS measure, hydro_water_reservoir_actual_aggregated AS v FROM g0
  UNION ALL SELECT country_code, ts, 'nuclear_actual_aggregated' AS measure, nuclear_actual_aggregated AS v FROM g0
  UNION ALL SELECT country_code, ts, 'other_actual_aggregated' AS measure, other_actual_aggregated AS v FROM g0
  UNION ALL SELECT country_code, ts, 'other_renewable_actual_aggregated' AS measure, other_renewable_actual_aggregated AS v FROM g0
  UNION ALL SELECT country_code, ts, 'solar_actual_aggregated' AS measure, solar_actual_aggregated AS v FROM g0
  UNION ALL SELECT country_code, ts, 'solar_actual_consumption' AS measure, solar_actual_consumption AS v FROM g0
  UNION ALL SELECT country_code, ts, 'waste_actual_aggregated' AS measure, waste_actual_aggregated AS v FROM g0
  UNION ALL SELECT country_code, ts, 'wind_offshore_actual_aggregated' AS measure, wind_offshore_actual_aggregated AS v FROM g0
  UNION ALL SELECT country_code, ts, 'wind_onshore_actual_aggregated' AS measure, wind_onshore_actual_aggregated AS v FROM g0
  UNION ALL SELECT country_code, ts, 'wind_onshore_actual_consumption' AS measure, wind_onshore_actual_consumption AS v FROM g0)
SELECT l.country_code, CAST(date_trunc('month', CAST(timezone('UTC', l.ts) AS DATE)) AS DATE) AS month_start, measure, avg(v) AS mean_mw, count(*) AS n
FROM l JOIN g USING (country_code, ts) WHERE v IS NOT NULL GROUP BY ALL
