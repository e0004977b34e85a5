WITH cells AS (
    SELECT offset_hours, measure, trunc(round(100 * cr, 9))::INT AS cell
    FROM $_history_lags
), report AS (
    SELECT offset_hours,
           max(cell) FILTER (measure = 'temp') AS temp,
           max(cell) FILTER (measure = 'dewpt') AS dewpt,
           max(cell) FILTER (measure = 'visby') AS visby,
           max(cell) FILTER (measure = 'windspd') AS windspd,
           max(cell) FILTER (measure = 'cloudhigh') AS cloudhigh,
           max(cell) FILTER (measure = 'winddir') AS winddir
    FROM cells
    GROUP BY offset_hours
)
SELECT *, concat(offset_hours, chr(9), temp, chr(9), dewpt, chr(9), visby, chr(9),
                 windspd, chr(9), cloudhigh, chr(9), winddir) AS report_line
FROM report
