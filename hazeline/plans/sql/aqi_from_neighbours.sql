WITH hourly AS (
    SELECT cityname AS source, hour_no * 3600 AS hour_ts, avg(aqi) AS value
    FROM $_valid_aqi
    GROUP BY ALL
), around AS (
    SELECT c.cityname, s.cityname AS source,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(s.latitude - c.latitude) / 2) ^ 2
               + cos(radians(c.latitude)) * cos(radians(s.latitude))
                 * sin(radians(s.longitude - c.longitude) / 2) ^ 2))) AS km,
           CASE WHEN c.cityname <> s.cityname THEN 1 / greatest(km, 1) ^ 2 END AS weight
    FROM $_usable_cities c, $_usable_cities s
)
SELECT cityname, hour_ts, max(value) FILTER (cityname = source) AS observed,
       count(weight) AS n_neighbours, sum(weight * value) / sum(weight) AS estimate
FROM around JOIN hourly USING (source)
WHERE round(km, 6) <= 300
GROUP BY cityname, hour_ts
