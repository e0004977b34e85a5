WITH swept AS (
    SELECT w.cityname, k::INT AS offset_hours, measure, count(*) AS n,
           CASE WHEN min(value) < max(value) AND min(aqi) < max(aqi) THEN corr(value, aqi) END AS cr
    FROM $_filled_values w
    JOIN (SELECT *, unnest(range(-6, 25)) AS k FROM $fill_aqi) a
      ON w.cityname = a.cityname AND w.ts = a.ts - 3600 * k
    GROUP BY ALL
)
SELECT *, cr IS NOT NULL AND row_number() OVER strongest = 1 AS is_peak
FROM swept
WINDOW strongest AS (PARTITION BY cityname
                     ORDER BY round(abs(cr), 9) DESC NULLS LAST, offset_hours, measure)
