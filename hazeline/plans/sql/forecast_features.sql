WITH days AS (
    SELECT cityname, obs_date, mean_aqi FROM $daily_aqi
), weather AS (
    SELECT cityname, obs_date,
           avg(temp) FILTER (ring = '100km') AS temp_100km,
           avg(dewpt) FILTER (ring = '100km') AS dewpt_100km,
           avg(windspd) FILTER (ring = '100km') AS windspd_100km,
           avg(temp) FILTER (ring = '300km') AS temp_300km,
           avg(dewpt) FILTER (ring = '300km') AS dewpt_300km,
           avg(windspd) FILTER (ring = '300km') AS windspd_300km,
           avg(temp) FILTER (ring = '600km') AS temp_600km,
           avg(dewpt) FILTER (ring = '600km') AS dewpt_600km,
           avg(windspd) FILTER (ring = '600km') AS windspd_600km,
           avg(temp) FILTER (ring = '1000km') AS temp_1000km,
           avg(dewpt) FILTER (ring = '1000km') AS dewpt_1000km,
           avg(windspd) FILTER (ring = '1000km') AS windspd_1000km,
           avg(temp) FILTER (ring = 'ocean') AS temp_ocean,
           avg(dewpt) FILTER (ring = 'ocean') AS dewpt_ocean,
           avg(windspd) FILTER (ring = 'ocean') AS windspd_ocean
    FROM $_valid_weather JOIN (SELECT DISTINCT stationid, ring FROM stations) USING (stationid)
    GROUP BY ALL
)
SELECT d.*, w.* EXCLUDE (cityname, obs_date),
       d1.mean_aqi AS aqi_1d, d2.mean_aqi AS aqi_2d, d3.mean_aqi AS aqi_3d
FROM days d
LEFT JOIN weather w ON w.cityname = d.cityname AND w.obs_date = d.obs_date
LEFT JOIN days d1 ON d1.cityname = d.cityname AND d1.obs_date = d.obs_date + 1
LEFT JOIN days d2 ON d2.cityname = d.cityname AND d2.obs_date = d.obs_date + 2
LEFT JOIN days d3 ON d3.cityname = d.cityname AND d3.obs_date = d.obs_date + 3
