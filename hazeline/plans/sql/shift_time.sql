SELECT obs_id, stationid, cityname, ts - 10800 AS ts,
       winddir, windspd, cloudhigh, visby, temp, dewpt
FROM $fill_weather
