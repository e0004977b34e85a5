SELECT offset_hours, obs_id, reading_id, a.cityname, a.ts, aqi,
       temp, dewpt, visby, windspd, cloudhigh, winddir
FROM $fill_weather w
JOIN (SELECT *, unnest([-6, 0, 6, 12]) AS offset_hours FROM $fill_aqi) a
  ON w.cityname = a.cityname AND w.ts = a.ts - 3600 * offset_hours
