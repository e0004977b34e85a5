-- Each weather line with its fields, counted from 1, and its time if it names a real one.
SELECT *,
       CASE WHEN regexp_full_match(f[3], '[0-9]{8}')
                 AND regexp_full_match(f[4], '([01][0-9]|2[0-3])[0-5][0-9]')
            THEN epoch(try_strptime(f[3] || f[4], '%Y%m%d%H%M'))::BIGINT END AS ts
FROM (SELECT * EXCLUDE (line),
             CASE WHEN rtrim(line, ',') = '' THEN []
                  ELSE string_split(rtrim(line, ','), ',') END AS f
      FROM weather_lines)
