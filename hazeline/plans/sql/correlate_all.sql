WITH names AS (
    SELECT unnest(['aqi', 'temp', 'dewpt', 'visby', 'cloudhigh', 'windspd', 'winddir']) AS name
), cells AS (
    SELECT obs_id, reading_id, name, value
    FROM $join_on_city_time
         UNPIVOT (value FOR name IN (aqi, winddir, windspd, cloudhigh, visby, temp, dewpt))
), computed AS (
    SELECT a.name AS x, b.name AS y, count(*) AS n,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS cr
    FROM cells a JOIN cells b USING (obs_id, reading_id)
    GROUP BY a.name, b.name
)
SELECT 0 AS offset_hours, x, y, cr, 0 AS flag, coalesce(n, 0) AS n
FROM (SELECT a.name AS x, b.name AS y FROM names a JOIN names b ON a.name <> b.name)
LEFT JOIN computed USING (x, y)
