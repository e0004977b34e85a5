SELECT cityname, row_number() OVER nearest::INT AS rank_no, stationid, distance_km
FROM $_distances
WINDOW nearest AS (PARTITION BY cityname ORDER BY round(distance_km, 6), stationid)
QUALIFY rank_no <= 5
