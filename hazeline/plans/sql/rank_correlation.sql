WITH ranks AS (
    SELECT cityname, measure,
           rank() OVER (PARTITION BY cityname, measure ORDER BY p.value)
               + (count(*) OVER (PARTITION BY cityname, measure, p.value) - 1) / 2 AS value,
           rank() OVER (PARTITION BY cityname, measure ORDER BY p.aqi)
               + (count(*) OVER (PARTITION BY cityname, measure, p.aqi) - 1) / 2 AS aqi
    FROM $_paired_values p
)
SELECT cityname, measure, count(*) AS n,
       CASE WHEN min(value) < max(value) AND min(aqi) < max(aqi) THEN corr(value, aqi) END AS rho
FROM ranks
GROUP BY ALL
