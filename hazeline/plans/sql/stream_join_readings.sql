SELECT obs_id, reading_id, cityname, ts, aqi, temp, dewpt, visby, windspd, cloudhigh, winddir
FROM $_valid_weather w JOIN $_valid_aqi a USING (cityname, ts)
WHERE abs(epoch_us(w.received_at) - ts * 1000000) <= 86400000000
  AND abs(epoch_us(a.received_at) - ts * 1000000) <= 86400000000
