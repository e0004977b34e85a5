WITH texts AS (
    SELECT ts, unnest(range(4, 1006))::INT AS field_no, unnest(f[5:1006]) AS field
    FROM $_weather_fields
    WHERE len(f) >= 1008 AND ts <> 0
), numbers AS (
    SELECT ts, field_no,
           try_cast(trunc(try_cast(regexp_extract(field,
               '^[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*\z',
               1) AS FLOAT)::DOUBLE) AS INT) AS value
    FROM texts
    WHERE field <> ''
)
SELECT field_no, count(*) AS n,
       CASE WHEN min(value) < max(value) AND min(aqi) < max(aqi) THEN corr(value, aqi) END AS cr
FROM numbers JOIN $_parsed_aqi USING (ts)
WHERE delivery = 'study' AND aqi IS NOT NULL AND value <> -999
  AND NOT (field_no IN (7, 10) AND value = 999)
  AND NOT (field_no = 12 AND value = 99999)
  AND NOT (field_no IN (16, 20, 22) AND value = 9999)
GROUP BY field_no
