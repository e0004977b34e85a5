SELECT reading_id, cityname, ts,
       coalesce(aqi, trunc(list_avg([
           lag(aqi, 1 IGNORE NULLS) OVER w, lag(aqi, 2 IGNORE NULLS) OVER w,
           lag(aqi, 3 IGNORE NULLS) OVER w])), 0)::INT AS aqi
FROM (SELECT * REPLACE (nullif(aqi, -999) AS aqi) FROM aqi_obs)
WINDOW w AS (PARTITION BY cityname ORDER BY ts, reading_id)
