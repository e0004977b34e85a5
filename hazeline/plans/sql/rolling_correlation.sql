WITH pairs AS (
    SELECT *, DATE '1970-01-01' + floor(ts / 86400)::INT AS pair_date
    FROM $_paired_values
    WHERE measure IN ('temp', 'windspd', 'visby')
), windows AS (
    SELECT cityname, obs_date, measure, count(*) AS n,
           CASE WHEN min(value) < max(value) AND min(aqi) < max(aqi) THEN corr(value, aqi) END AS cr
    FROM (SELECT *, pair_date + unnest(range(28))::INT AS obs_date FROM pairs)
    GROUP BY cityname, obs_date, measure
    HAVING max(pair_date) = obs_date
)
SELECT cityname, obs_date, n,
       max(cr) FILTER (measure = 'temp') AS cr_temp,
       max(cr) FILTER (measure = 'windspd') AS cr_windspd,
       max(cr) FILTER (measure = 'visby') AS cr_visby
FROM windows
GROUP BY ALL
