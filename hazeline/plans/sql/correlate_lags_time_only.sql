SELECT k::INT AS offset_hours, measure, count(*) AS n,
       CASE WHEN min(value) < max(value) AND min(aqi) < max(aqi) THEN corr(value, aqi) END AS cr
FROM $_filled_values w
JOIN (SELECT *, unnest(range(0, 73, 3)) AS k FROM $fill_aqi) a
  ON w.ts = a.ts - 3600 * k
GROUP BY ALL
