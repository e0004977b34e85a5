SELECT 0 AS offset_hours, 'aqi' AS x, y,
       CASE WHEN min(value) < max(value) AND min(aqi) < max(aqi) THEN corr(value, aqi) END AS cr,
       0 AS flag, count(value) AS n
FROM (SELECT unnest(['temp', 'dewpt', 'visby', 'windspd']) AS y)
LEFT JOIN $_paired_values ON measure = y
GROUP BY y
UNION ALL
SELECT 0, 'aqi', unnest(['ts', 'cloudhigh', 'winddir']), 0, 1, 0
