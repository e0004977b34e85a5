-- The valid values of the weather history, one row per report and measure.
SELECT obs_id, stationid, ts, measure, value
FROM $_valid_weather
     UNPIVOT (value FOR measure IN (winddir, windspd, cloudhigh, visby, temp, dewpt))
