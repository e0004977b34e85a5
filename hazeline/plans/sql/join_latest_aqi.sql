SELECT obs_id, w.cityname, w.ts, reading_id, aqi, w.ts - a.ts AS age_seconds
FROM weather_obs w
LEFT JOIN $_valid_aqi a ON w.cityname = a.cityname AND w.ts - a.ts BETWEEN 0 AND 10800
QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY a.ts DESC, reading_id DESC) = 1
