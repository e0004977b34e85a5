WITH accepted AS (
    SELECT *
    FROM $_valid_aqi
    QUALIFY coalesce(ts > max(ts) OVER (PARTITION BY cityname ORDER BY received_at, reading_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT reading_id, cityname, ts, aqi, CASE WHEN aqi > 150 THEN 'raised' ELSE 'cleared' END AS alert
FROM accepted
WHERE aqi > 150 OR aqi <= 100
QUALIFY (aqi > 150)
        <> lag(aqi > 150, 1, false) OVER (PARTITION BY cityname ORDER BY received_at, reading_id)
