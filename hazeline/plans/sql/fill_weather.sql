SELECT obs_id, stationid, cityname, ts,
       coalesce(winddir, trunc(list_avg([
           lag(winddir, 1 IGNORE NULLS) OVER w, lag(winddir, 2 IGNORE NULLS) OVER w,
           lag(winddir, 3 IGNORE NULLS) OVER w])), 0)::INT AS winddir,
       coalesce(windspd, trunc(list_avg([
           lag(windspd, 1 IGNORE NULLS) OVER w, lag(windspd, 2 IGNORE NULLS) OVER w,
           lag(windspd, 3 IGNORE NULLS) OVER w])), 0)::INT AS windspd,
       coalesce(cloudhigh, trunc(list_avg([
           lag(cloudhigh, 1 IGNORE NULLS) OVER w, lag(cloudhigh, 2 IGNORE NULLS) OVER w,
           lag(cloudhigh, 3 IGNORE NULLS) OVER w])), 0)::INT AS cloudhigh,
       coalesce(visby, trunc(list_avg([
           lag(visby, 1 IGNORE NULLS) OVER w, lag(visby, 2 IGNORE NULLS) OVER w,
           lag(visby, 3 IGNORE NULLS) OVER w])), 0)::INT AS visby,
       coalesce(temp, trunc(list_avg([
           lag(temp, 1 IGNORE NULLS) OVER w, lag(temp, 2 IGNORE NULLS) OVER w,
           lag(temp, 3 IGNORE NULLS) OVER w])), 0)::INT AS temp,
       coalesce(dewpt, trunc(list_avg([
           lag(dewpt, 1 IGNORE NULLS) OVER w, lag(dewpt, 2 IGNORE NULLS) OVER w,
           lag(dewpt, 3 IGNORE NULLS) OVER w])), 0)::INT AS dewpt,
       remarks
FROM $_valid_weather
WINDOW w AS (PARTITION BY stationid ORDER BY ts, obs_id)
