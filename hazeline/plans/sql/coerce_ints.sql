SELECT measure, raw_text,
       try_cast(trunc(try_cast(regexp_extract(raw_text,
           '^[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*\z',
           1) AS FLOAT)::DOUBLE) AS INT) AS int_value,
       count(*) AS n
FROM (SELECT f[8] AS winddir, f[11] AS windspd, f[13] AS cloudhigh,
             f[17] AS visby, f[21] AS temp, f[23] AS dewpt
      FROM $_weather_fields
      WHERE len(f) >= 1008)
     UNPIVOT (raw_text FOR measure IN (winddir, windspd, cloudhigh, visby, temp, dewpt))
GROUP BY measure, raw_text
