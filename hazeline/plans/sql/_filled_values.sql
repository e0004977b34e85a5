-- The filled weather with one row per report and measure.
SELECT * EXCLUDE (remarks)
FROM $fill_weather UNPIVOT (value FOR measure IN (winddir, windspd, cloudhigh, visby, temp, dewpt))
