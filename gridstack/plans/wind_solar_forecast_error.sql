WITH w AS (SELECT country_code, ts, max(solar) AS fs, max(wind_offshore) AS ff, max(wind_onshore) AS fn
      FROM wind_and_solar_forecast WHERE ts IS NOT NULL GROUP BY ALL),
g AS (SELECT country_code, ts, max(solar_actual_aggregated) AS gs, max(wind_offshore_actual_aggregated) AS gf,
             max(wind_onshore_actual_aggregated) AS gn FROM generation WHERE ts IS NOT NULL GROUP BY ALL),
j AS (SELECT * FROM w JOIN g USING (country_code, ts))
SELECT country_code, CAST(timezone('UTC', ts) AS DATE) AS data_date,
       count(*) FILTER (WHERE fs IS NOT NULL AND gs IS NOT NULL) AS n_solar, avg(abs(fs - gs)) AS mae_solar,
       count(*) FILTER (WHERE ff IS NOT NULL AND gf IS NOT NULL) AS n_wind_offshore, avg(abs(ff - gf)) AS mae_wind_offshore,
       count(*) FILTER (WHERE fn IS NOT NULL AND gn IS NOT NULL) AS n_wind_onshore, avg(abs(fn - gn)) AS mae_wind_onshore
FROM j WHERE (fs IS NOT NULL AND gs IS NOT NULL) OR (ff IS NOT NULL AND gf IS NOT NULL) OR (fn IS NOT NULL AND gn IS NOT NULL)
GROUP BY ALL
