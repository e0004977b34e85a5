WITH listed AS (
    SELECT line[1:6] AS stationid, trim(line[14:43], ' ') AS station_name,
           try_cast(regexp_extract(line[127:134], '^ *([+-]?[0-9]+(\.[0-9]+)?) *\z', 1)
                    AS DOUBLE) AS latitude,
           try_cast(regexp_extract(line[136:144], '^ *([+-]?[0-9]+(\.[0-9]+)?) *\z', 1)
                    AS DOUBLE) AS longitude,
           try_cast(regexp_extract(line[146:154], '^ *([+-]?[0-9]+(\.[0-9]+)?) *\z', 1)
                    AS DOUBLE) AS elevation
    FROM station_lines
    WHERE length(line) >= 154 AND regexp_matches(line, '^[0-9]{6}')
    QUALIFY row_number() OVER (PARTITION BY line[1:6] ORDER BY line_id DESC) = 1
), known AS (
    SELECT DISTINCT * FROM stations
)
SELECT stationid, l.station_name, cityname, ring, l.latitude, l.longitude, l.elevation,
       CASE WHEN known.stationid IS NULL THEN 'added' ELSE 'updated' END AS outcome
FROM listed l LEFT JOIN known USING (stationid)
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM known ANTI JOIN listed USING (stationid)
