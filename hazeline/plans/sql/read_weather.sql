SELECT line_id, f[1] AS stationid, ts,
       nullif(nullif(ints[8], -999), 999) AS winddir,
       nullif(nullif(ints[11], -999), 999) AS windspd,
       nullif(nullif(ints[13], -999), 99999) AS cloudhigh,
       nullif(nullif(ints[17], -999), 9999) AS visby,
       nullif(nullif(ints[21], -999), 9999) AS temp,
       nullif(nullif(ints[23], -999), 9999) AS dewpt,
       string_split(f[1007], ';')[1] AS remarks
FROM (SELECT *, [try_cast(trunc(try_cast(regexp_extract(field,
          '^[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*\z',
          1) AS FLOAT)::DOUBLE) AS INT) FOR field IN f[1:23]] AS ints
      FROM $_weather_fields
      WHERE len(f) >= 1008 AND ts <> 0)
