SELECT obs_id, stationid, ts, string_split(remarks, ';')[1] AS remark
FROM weather_obs
