SELECT obs_id, stationid, ts,
       CASE WHEN ts < max(ts) OVER station - 86400 THEN 'late'
            WHEN row_number() OVER versions = 1 THEN 'new'
            WHEN lag(stored) OVER versions = stored THEN 'resent'
            ELSE 'corrected' END AS verdict
FROM (SELECT *, [winddir, windspd, cloudhigh, visby, temp, dewpt]::TEXT AS stored FROM weather_obs)
WINDOW station AS (PARTITION BY stationid ORDER BY received_at, obs_id),
       versions AS (PARTITION BY stationid, ts ORDER BY received_at, obs_id)
