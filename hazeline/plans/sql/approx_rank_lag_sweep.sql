WITH pairs AS (
    SELECT k::INT AS offset_hours, measure, value, aqi
    FROM $_filled_values w
    JOIN (SELECT *, unnest(range(0, 169, 12)) AS k FROM $fill_aqi) a
      ON w.cityname = a.cityname AND w.ts = a.ts - 3600 * k
), ranks AS (
    SELECT offset_hours, measure,
           rank() OVER (PARTITION BY offset_hours, measure ORDER BY p.value)
               + (count(*) OVER (PARTITION BY offset_hours, measure, p.value) - 1) / 2 AS value,
           rank() OVER (PARTITION BY offset_hours, measure ORDER BY p.aqi)
               + (count(*) OVER (PARTITION BY offset_hours, measure, p.aqi) - 1) / 2 AS aqi
    FROM pairs p
), cells AS (
    SELECT offset_hours,
           unnest(['winddir', 'windspd', 'cloudhigh', 'visby', 'temp', 'dewpt']) AS measure
    FROM (SELECT unnest(range(0, 169, 12))::INT AS offset_hours)
)
SELECT offset_hours, measure,
       CASE WHEN min(value) < max(value) AND min(aqi) < max(aqi) THEN corr(value, aqi) END AS rho
FROM cells LEFT JOIN ranks USING (offset_hours, measure)
GROUP BY ALL
