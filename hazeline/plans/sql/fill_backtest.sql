WITH errors AS (
    SELECT measure, unnest([1, 3, 6]) AS history_size, trunc(unnest(guesses)) - value AS error
    FROM (SELECT measure, value,
                 [avg(value) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING),
                  avg(value) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
                  avg(value) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)] AS guesses
          FROM $_valid_values
          WINDOW w AS (PARTITION BY stationid, measure ORDER BY ts, obs_id))
), trials AS (
    SELECT measure, unnest([1, 3, 6]) AS history_size
    FROM (SELECT unnest(['winddir', 'windspd', 'cloudhigh', 'visby', 'temp', 'dewpt']) AS measure)
)
SELECT measure, history_size, count(error) AS n, avg(abs(error)) AS mae, avg(error * error) AS mse
FROM trials LEFT JOIN errors USING (measure, history_size)
GROUP BY ALL
