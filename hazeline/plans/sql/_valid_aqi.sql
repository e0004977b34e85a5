-- The readings that have a value.
SELECT *, DATE '1970-01-01' + floor(ts / 86400)::INT AS obs_date,
       floor(ts / 3600)::BIGINT AS hour_no
FROM aqi_obs
WHERE aqi <> -999
