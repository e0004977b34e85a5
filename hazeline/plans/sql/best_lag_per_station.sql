WITH swept AS (
    SELECT w.cityname, stationid, k::INT AS offset_hours, measure, count(*) AS n,
           CASE WHEN min(value) < max(value) AND min(aqi) < max(aqi) THEN corr(value, aqi) END AS cr
    FROM $_filled_values w
    JOIN (SELECT *, unnest(range(0, 37, 3)) AS k FROM $fill_aqi) a
      ON w.cityname = a.cityname AND w.ts = a.ts - 3600 * k
    GROUP BY ALL
)
SELECT cityname, stationid, measure, offset_hours, n, cr
FROM swept
WHERE n >= 30 AND cr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cityname, stationid, measure
                           ORDER BY round(abs(cr), 9) DESC, offset_hours) = 1
