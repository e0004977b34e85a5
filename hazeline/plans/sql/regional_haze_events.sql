WITH RECURSIVE hazy AS (
    SELECT row_number() OVER (ORDER BY obs_date, cityname) AS id, *
    FROM $daily_aqi LEFT JOIN $_usable_cities USING (cityname)
    WHERE mean_aqi > 150
), links AS (
    SELECT a.id AS source, b.id AS target
    FROM hazy a JOIN hazy b ON abs(a.obs_date - b.obs_date) <= 1
    WHERE a.cityname = b.cityname
       OR a.latitude IS NOT NULL AND b.latitude IS NOT NULL
          AND round(2 * 6371 * asin(least(1, sqrt(
              sin(radians(b.latitude - a.latitude) / 2) ^ 2
              + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * sin(radians(b.longitude - a.longitude) / 2) ^ 2))), 6) <= 120
), reached(id, member) AS (
    SELECT id, id FROM hazy
    UNION
    SELECT id, target FROM reached JOIN links ON member = source
)
SELECT h.cityname, h.obs_date, min(m.obs_date) AS first_date,
       first(m.cityname ORDER BY m.id) AS first_city, max(m.obs_date) AS last_date,
       count(DISTINCT m.cityname) AS n_cities
FROM hazy h JOIN reached r ON r.id = h.id JOIN hazy m ON m.id = r.member
GROUP BY ALL
