-- The distance from every city to every station, by the haversine formula.
SELECT c.cityname, stationid,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(s.latitude - c.latitude) / 2) ^ 2
           + cos(radians(c.latitude)) * cos(radians(s.latitude))
             * sin(radians(s.longitude - c.longitude) / 2) ^ 2))) AS distance_km
FROM $_usable_cities c, (SELECT DISTINCT * FROM stations) s
WHERE s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180
