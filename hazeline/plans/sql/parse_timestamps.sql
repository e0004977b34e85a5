-- Chicago is six hours behind UTC, and five from 03:00 on the second Sunday of March until 01:00
-- on the first Sunday of November. That rule has held since 2007.
WITH clocks AS (
    SELECT *, make_timestamp(ts * 1000000) AS wall,
           make_date(year(wall), 3, 14) AS march, make_date(year(wall), 11, 7) AS november
    FROM $read_aqi
), instants AS (
    SELECT line_id, cityname,
           ts + 3600 * CASE WHEN wall >= march - dayofweek(march)::INT + INTERVAL 3 HOUR
                                 AND wall < november - dayofweek(november)::INT + INTERVAL 1 HOUR
                            THEN 5 ELSE 6 END AS ts
    FROM clocks
)
SELECT *, strftime(make_timestamp(ts * 1000000), '%Y%m%d%H%M') AS utc_text FROM instants
