SELECT obs_id, reading_id, stationid, cityname, ts, aqi,
       temp, dewpt, visby, windspd, cloudhigh, winddir
FROM $fill_weather JOIN $fill_aqi USING (cityname, ts)
