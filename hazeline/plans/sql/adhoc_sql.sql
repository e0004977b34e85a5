SELECT cityname,
       CASE WHEN speed < 2 THEN 'calm' WHEN speed < 6 THEN 'breeze' ELSE 'windy' END AS wind,
       count(*) AS n_readings, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi
FROM (SELECT cityname, ts + 21600 AS ts, avg(windspd) AS speed FROM $fill_weather GROUP BY ALL)
JOIN $fill_aqi USING (cityname, ts)
GROUP BY ALL
