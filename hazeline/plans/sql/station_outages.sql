WITH gaps AS (
    SELECT stationid, lag(ts) OVER (PARTITION BY stationid ORDER BY ts) AS last_ts, ts AS next_ts,
           next_ts - last_ts AS gap_seconds
    FROM (SELECT DISTINCT stationid, ts FROM weather_obs)
), usual AS (
    SELECT stationid, first(gap_seconds ORDER BY n DESC, gap_seconds) AS usual_seconds
    FROM (SELECT stationid, gap_seconds, count(gap_seconds) AS n FROM gaps GROUP BY ALL)
    GROUP BY stationid
)
SELECT * FROM gaps JOIN usual USING (stationid) WHERE gap_seconds > 3 * usual_seconds
