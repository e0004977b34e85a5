SELECT string_split(coalesce(remarks, ''), ';')[1] AS remark, count(DISTINCT obs_id) AS n_reports,
       count(aqi) AS n_pairs, avg(aqi) AS mean_aqi
FROM weather_obs LEFT JOIN $_valid_aqi USING (cityname, ts)
GROUP BY ALL
