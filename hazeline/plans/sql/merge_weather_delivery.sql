SELECT stationid, ts, winddir, windspd, cloudhigh, visby, temp, dewpt, remarks, taken_from
FROM (SELECT * REPLACE (string_split(remarks, ';')[1] AS remarks),
             obs_id AS row_id, 'history' AS taken_from
      FROM $_valid_weather
      UNION ALL BY NAME
      SELECT parsed.*, received_at, line_id AS row_id, 'delivery' AS taken_from
      FROM $read_weather parsed JOIN weather_lines USING (line_id))
QUALIFY row_number() OVER (PARTITION BY stationid, ts
                           ORDER BY taken_from, received_at DESC, row_id DESC) = 1
