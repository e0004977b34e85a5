SELECT cityname, start_ts, count(*) AS n, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi
FROM (SELECT *, (floor(ts / 21600)::BIGINT - unnest(range(4))) * 21600 AS start_ts
      FROM $_valid_aqi
      WHERE abs(epoch_us(received_at) - ts * 1000000) <= 86400000000)
GROUP BY ALL
