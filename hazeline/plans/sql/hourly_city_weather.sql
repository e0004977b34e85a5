SELECT cityname, hour_ts, count(*) AS n_stations,
       avg(temp) AS temp, avg(dewpt) AS dewpt, avg(windspd) AS windspd, avg(visby) AS visby
FROM (SELECT cityname, floor(ts / 3600)::BIGINT * 3600 AS hour_ts, stationid,
             avg(temp) AS temp, avg(dewpt) AS dewpt, avg(windspd) AS windspd, avg(visby) AS visby
      FROM $_valid_weather
      GROUP BY ALL)
GROUP BY ALL
