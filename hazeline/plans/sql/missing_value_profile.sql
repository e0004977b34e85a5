WITH counted AS (
    SELECT stationid, measure, value,
           count(value) OVER (PARTITION BY stationid, measure ORDER BY ts, obs_id) AS valid_so_far
    FROM $_valid_weather
         UNPIVOT INCLUDE NULLS
         (value FOR measure IN (winddir, windspd, cloudhigh, visby, temp, dewpt))
), runs AS (
    SELECT stationid, measure, valid_so_far, count(*) AS n, count(*) - count(value) AS run
    FROM counted
    GROUP BY ALL
)
SELECT stationid, measure, sum(n)::BIGINT AS n_rows, sum(run)::BIGINT AS n_missing,
       coalesce(max(run) FILTER (valid_so_far = 0), 0) AS n_leading, max(run) AS longest_run
FROM runs
GROUP BY ALL
