WITH answer AS (
    SELECT obs_id, reading_id, aqi, visby AS sight_limit,
           row_number() OVER (ORDER BY aqi DESC, obs_id, reading_id) AS place
    FROM $join_on_city_time
    WHERE aqi > 100
)
SELECT 'default' AS run_name, * EXCLUDE (place) FROM answer WHERE place <= 1000
UNION ALL
SELECT 'own_limit', * EXCLUDE (place) FROM answer WHERE place <= 1500
UNION ALL
SELECT 'uncapped', * EXCLUDE (place) FROM answer
