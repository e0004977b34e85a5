WITH hazy AS (
    SELECT cityname, hour_no, max(aqi) AS peak,
           hour_no - row_number() OVER (PARTITION BY cityname ORDER BY hour_no) AS episode
    FROM $_valid_aqi
    GROUP BY cityname, hour_no
    HAVING avg(aqi) > 150
), episodes AS (
    SELECT cityname, min(hour_no) * 3600 AS start_ts, (max(hour_no) + 1) * 3600 AS end_ts,
           count(*)::INT AS n_hours, max(peak) AS peak_aqi
    FROM hazy
    GROUP BY cityname, episode
)
SELECT e.*, avg(windspd) AS mean_windspd
FROM episodes e
LEFT JOIN $_valid_weather w ON w.cityname = e.cityname AND ts >= start_ts AND ts < end_ts
GROUP BY ALL
