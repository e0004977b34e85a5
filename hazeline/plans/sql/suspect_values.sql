WITH centred AS (
    SELECT obs_id, measure, stationid, value AS observed,
           quantile_disc(value, 0.5) OVER (PARTITION BY stationid, measure) AS station_median
    FROM $_valid_values
    WHERE measure IN ('windspd', 'visby', 'temp', 'dewpt')
)
SELECT *, quantile_disc(abs(observed::BIGINT - station_median), 0.5)
              OVER (PARTITION BY stationid, measure) AS station_mad
FROM centred
QUALIFY abs(observed::BIGINT - station_median) > 10 * greatest(station_mad, 1)
