SELECT 'reports' AS view_name, count(*) AS n_rows, count(DISTINCT stationid) AS n_series,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM weather_obs
UNION ALL
SELECT 'readings', count(*), count(DISTINCT cityname), min(ts), max(ts) FROM aqi_obs
