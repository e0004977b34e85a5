SELECT 'weather' AS feed, line_id, file_path, ts
FROM $_weather_fields WHERE len(f) >= 1008 AND ts <> 0
UNION ALL
SELECT 'aqi', line_id, file_path, ts
FROM $_aqi_fields WHERE delivery = 'recent' AND len(f) >= 10 AND ts IS NOT NULL
