SELECT ts, aqi, temp, dewpt, visby, windspd, cloudhigh, winddir FROM $join_on_time
