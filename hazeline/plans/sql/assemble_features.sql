SELECT obs_id, reading_id, aqi::DOUBLE AS label,
       [temp, dewpt, windspd, winddir, cloudhigh, visby]::DOUBLE[] AS features
FROM $join_on_city_time
