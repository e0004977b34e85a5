SELECT row_number() OVER (ORDER BY ts, obs_id, reading_id)::INT AS row_no,
       obs_id, reading_id, ts, aqi, temp, dewpt, visby, windspd, cloudhigh, winddir
FROM $join_on_city_time
QUALIFY row_no <= 10
