-- The readings of both AQI deliveries, with null for missing values.
SELECT delivery, line_id, f[1] AS cityname, ts,
       nullif(try_cast(trunc(try_cast(regexp_extract(f[8],
           '^[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*\z',
           1) AS FLOAT)::DOUBLE) AS INT), -999) AS aqi
FROM $_aqi_fields
WHERE len(f) >= 10 AND ts IS NOT NULL
