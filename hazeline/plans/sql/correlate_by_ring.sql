SELECT coalesce(ring, 'unknown') AS ring, k::INT AS offset_hours, measure, count(*) AS n,
       CASE WHEN min(value) < max(value) AND min(aqi) < max(aqi) THEN corr(value, aqi) END AS cr
FROM $_filled_values w
LEFT JOIN (SELECT DISTINCT stationid, ring FROM stations) USING (stationid)
JOIN (SELECT *, unnest(range(0, 49, 6)) AS k FROM $fill_aqi) a
  ON w.cityname = a.cityname AND w.ts = a.ts - 3600 * k
GROUP BY ALL
