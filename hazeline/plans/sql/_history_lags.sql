-- The correlations over all cities, each with its own weather, at offsets from 0 to 24 hours.
SELECT k::INT AS offset_hours, measure,
       CASE WHEN min(value) < max(value) AND min(aqi) < max(aqi) THEN corr(value, aqi) END AS cr
FROM $_filled_values w
JOIN (SELECT *, unnest(range(25)) AS k FROM $fill_aqi) a
  ON w.cityname = a.cityname AND w.ts = a.ts - 3600 * k
GROUP BY k, measure
