SELECT obs_id, stationid, ts, winddir, windspd, cloudhigh, visby, temp, dewpt
FROM $_valid_weather
