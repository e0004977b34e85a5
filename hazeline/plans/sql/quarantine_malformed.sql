SELECT *
FROM (SELECT 'weather' AS feed, line_id, file_path, len(f)::INT AS n_fields,
             CASE WHEN len(f) < 1008 THEN 'too_few_fields'
                  WHEN ts IS NULL THEN 'bad_time'
                  WHEN ts = 0 THEN 'zero_time' END AS reason
      FROM $_weather_fields
      UNION ALL
      SELECT 'aqi', line_id, file_path, len(f)::INT,
             CASE WHEN len(f) < 10 THEN 'too_few_fields' WHEN ts IS NULL THEN 'bad_time' END
      FROM $_aqi_fields
      WHERE delivery = 'recent')
WHERE reason IS NOT NULL
