WITH sides AS (
    SELECT stationid, is_new, measure, value
    FROM (SELECT *, false AS is_new FROM $_valid_weather
          UNION ALL BY NAME
          SELECT *, true AS is_new FROM $read_weather)
         UNPIVOT INCLUDE NULLS (
             value FOR measure IN (winddir, windspd, cloudhigh, visby, temp, dewpt))
), reached AS (
    SELECT *,
           count(value) FILTER (NOT is_new) OVER (w ORDER BY value)
               / nullif(count(value) FILTER (NOT is_new) OVER w, 0) AS of_history,
           count(value) FILTER (is_new) OVER (w ORDER BY value)
               / nullif(count(value) FILTER (is_new) OVER w, 0) AS of_delivery
    FROM sides
    WINDOW w AS (PARTITION BY stationid, measure)
)
SELECT stationid, measure,
       count(value) FILTER (NOT is_new) AS n_history,
       count(value) FILTER (is_new) AS n_delivery,
       avg((value IS NULL)::INT) FILTER (NOT is_new) AS missing_history,
       avg((value IS NULL)::INT) FILTER (is_new) AS missing_delivery,
       max(abs(of_history - of_delivery)) AS drift
FROM reached
GROUP BY stationid, measure
HAVING bool_or(is_new)
