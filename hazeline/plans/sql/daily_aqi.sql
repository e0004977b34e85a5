SELECT cityname, obs_date, count(*) AS n_readings, count(DISTINCT hour_no)::INT AS n_hours,
       avg(aqi) AS mean_aqi, min(aqi) AS min_aqi, max(aqi) AS max_aqi,
       first(ts ORDER BY aqi DESC, ts) AS peak_ts
FROM $_valid_aqi
GROUP BY ALL
