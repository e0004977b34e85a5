SELECT cityname, measure, count(value) AS n,
       CASE WHEN min(value) < max(value) AND min(aqi) < max(aqi) THEN corr(value, aqi) END AS cr
FROM (SELECT cityname, measure, value, CASE WHEN value IS NOT NULL THEN aqi END AS aqi
      FROM $stream_join_readings
           UNPIVOT INCLUDE NULLS
           (value FOR measure IN (winddir, windspd, cloudhigh, visby, temp, dewpt)))
GROUP BY ALL
