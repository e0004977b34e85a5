-- The study's correlations at every third offset from -6 to 24 hours.
SELECT k::INT AS offset_hours, measure,
       CASE WHEN min(value) < max(value) AND min(aqi) < max(aqi) THEN corr(value, aqi) END AS cr
FROM (SELECT * FROM $load_weather
      UNPIVOT (value FOR measure IN (winddir, windspd, cloudhigh, visby, temp, dewpt))) w
JOIN (SELECT *, unnest(range(-6, 27, 3)) AS k FROM $_loaded_aqi WHERE delivery = 'study') a
  ON w.ts = a.ts - 3600 * k
GROUP BY k, measure
