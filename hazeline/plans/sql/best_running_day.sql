WITH best_hours AS (
    SELECT cityname, obs_date, first((hour_no % 24 + 24) % 24 ORDER BY mean, hour_no)::INT AS hour
    FROM (SELECT cityname, obs_date, hour_no, avg(aqi) AS mean FROM $_valid_aqi GROUP BY ALL)
    GROUP BY ALL
)
SELECT cityname, date_trunc('week', obs_date)::DATE AS week_start, count(*)::INT AS n_days,
       first(obs_date ORDER BY mean_aqi, obs_date) AS best_date,
       min(mean_aqi) AS best_mean, max(mean_aqi) AS worst_mean,
       first(hour ORDER BY mean_aqi, obs_date) AS best_hour
FROM $daily_aqi JOIN best_hours USING (cityname, obs_date)
GROUP BY ALL
