SELECT stationid, ts, DATE '1970-01-01' + floor(ts / 86400)::INT AS obs_date,
       winddir, windspd, cloudhigh, visby, temp, dewpt, remarks
FROM $read_weather
