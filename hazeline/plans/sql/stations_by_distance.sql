SELECT cityname, band, count(distance_km) AS n_stations, avg(distance_km) AS mean_km
FROM (SELECT cityname, unnest(['100km', '300km', '600km', '1000km']) AS band FROM $_usable_cities)
LEFT JOIN (SELECT *, CASE WHEN round(distance_km, 6) < 100 THEN '100km'
                          WHEN round(distance_km, 6) < 450 THEN '300km'
                          WHEN round(distance_km, 6) < 800 THEN '600km'
                          WHEN round(distance_km, 6) < 1200 THEN '1000km' END AS band
           FROM $_distances) USING (cityname, band)
GROUP BY ALL
