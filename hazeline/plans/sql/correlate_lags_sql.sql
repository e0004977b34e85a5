WITH weather AS (
    SELECT offset_hours, cityname, floor((ts + 3600 * offset_hours) / 86400) AS day, measure,
           avg(value) AS value
    FROM (SELECT *, unnest([-12, 0, 12, 24, 36, 48]) AS offset_hours FROM $_filled_values)
    WHERE measure IN ('temp', 'windspd', 'visby')
    GROUP BY ALL
), air AS (
    SELECT cityname, floor(ts / 86400) AS day, avg(aqi) AS aqi FROM $fill_aqi GROUP BY ALL
)
SELECT offset_hours, measure, count(*) AS n,
       CASE WHEN min(value) < max(value) AND min(aqi) < max(aqi) THEN corr(value, aqi) END AS cr
FROM weather JOIN air USING (cityname, day)
GROUP BY ALL
