WITH days AS (
    SELECT k, avg(windspd) AS wind, max(aqi) AS peak, avg(temp) AS warmth, min(visby) AS sight
    FROM $load_weather w
    JOIN (SELECT *, unnest(range(-12, 37, 12)) AS k FROM $_loaded_aqi WHERE delivery = 'study') a
      ON w.ts + 3600 * k = a.ts
    GROUP BY k, stationid, floor(a.ts / 86400)
), cells AS (
    SELECT k, [coalesce(try_cast(trunc(round(1000 * cr, 9)) AS INT)::TEXT, '')
               FOR cr IN [corr(wind, peak), corr(warmth, peak), corr(sight, peak)]] AS items
    FROM days
    GROUP BY k
)
SELECT 1 AS line_no,
       concat_ws(chr(9), '%table offset', 'meanWind', 'Warmth', 'low_visby') AS report_line
UNION ALL
SELECT (1 + row_number() OVER (ORDER BY k))::INT, k || chr(9) || array_to_string(items, chr(9))
FROM cells
