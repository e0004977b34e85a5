-- The readings of both AQI deliveries, each delivery filled on its own.
SELECT delivery, cityname, ts,
       coalesce(aqi, trunc(list_avg([
           lag(aqi, 1 IGNORE NULLS) OVER w, lag(aqi, 2 IGNORE NULLS) OVER w,
           lag(aqi, 3 IGNORE NULLS) OVER w])), 0)::INT AS aqi
FROM $_parsed_aqi p
WINDOW w AS (PARTITION BY delivery, cityname ORDER BY ts, p.aqi NULLS FIRST)
