-- Each line of both AQI deliveries with its fields, counted from 1, and its time if it is real.
SELECT *,
       CASE WHEN regexp_matches(f[3], '(?s)^[0-9]{4}(.[0-9]{2}){2}.([01][0-9]|2[0-3]).[0-5][0-9]')
            THEN epoch(try_strptime(f[3][1:4] || f[3][6:7] || f[3][9:10] || f[3][12:13]
                                    || f[3][15:16], '%Y%m%d%H%M'))::BIGINT END AS ts
FROM (SELECT *,
             CASE WHEN rtrim(line, ',') = '' THEN []
                  ELSE string_split(rtrim(line, ','), ',') END AS f
      FROM (SELECT 'recent' AS delivery, * FROM aqi_lines
            UNION ALL
            SELECT 'study', * FROM study_aqi_lines))
