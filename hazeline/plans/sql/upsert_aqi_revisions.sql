SELECT cityname, ts, reading_id, nullif(aqi, -999) AS aqi,
       count(*) OVER (PARTITION BY cityname, ts) AS n_versions
FROM aqi_obs
QUALIFY row_number() OVER (PARTITION BY cityname, ts ORDER BY received_at DESC, reading_id DESC) = 1
