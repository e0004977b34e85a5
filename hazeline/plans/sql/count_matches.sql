WITH offsets AS (SELECT unnest(range(0, 2401, 120))::INT AS offset_hours),
matches AS (
    SELECT offset_hours, w.cityname = a.cityname AS same_city
    FROM weather_obs w
    JOIN (SELECT *, unnest(range(0, 2401, 120))::INT AS offset_hours FROM aqi_obs) a
      ON w.ts = a.ts - 3600 * offset_hours
)
SELECT offset_hours, count(same_city) AS n_time_only, count(*) FILTER (same_city) AS n_same_city
FROM offsets LEFT JOIN matches USING (offset_hours)
GROUP BY offset_hours
