SELECT cityname,
       ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][(winddir + 22) // 45 + 1] AS sector,
       count(*) AS n, avg(aqi) AS mean_aqi, avg((aqi > 150)::INT) AS hazy_share
FROM weather_obs JOIN $_valid_aqi USING (cityname, ts)
WHERE winddir BETWEEN 0 AND 360
GROUP BY ALL
