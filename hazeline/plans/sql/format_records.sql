SELECT 'weather' AS feed, obs_id AS row_id,
       concat_ws(', ', stationid, strftime(make_timestamp(ts * 1000000), '%Y%m%d%H%M'),
                 winddir || '.0', windspd || '.0', cloudhigh || '.0', visby || '.0',
                 temp || '.0', dewpt || '.0', coalesce(remarks, '')) AS line
FROM $fill_weather
UNION ALL
SELECT 'aqi', reading_id,
       concat_ws(', ', cityname, strftime(make_timestamp(ts * 1000000), '%Y%m%d%H%M'), aqi || '.0')
FROM $fill_aqi
