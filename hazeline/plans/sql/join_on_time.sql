SELECT stationid, cityname, ts, aqi, temp, dewpt, visby, windspd, cloudhigh, winddir
FROM $load_weather JOIN $_loaded_aqi USING (ts)
WHERE delivery = 'study'
