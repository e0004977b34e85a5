-- The weather history with null for missing values.
SELECT obs_id, stationid, cityname, ts, remarks, received_at,
       DATE '1970-01-01' + floor(ts / 86400)::INT AS obs_date,
       nullif(nullif(winddir, -999), 999) AS winddir,
       nullif(nullif(windspd, -999), 999) AS windspd,
       nullif(nullif(cloudhigh, -999), 99999) AS cloudhigh,
       nullif(nullif(visby, -999), 9999) AS visby,
       nullif(nullif(temp, -999), 9999) AS temp,
       nullif(nullif(dewpt, -999), 9999) AS dewpt
FROM weather_obs
