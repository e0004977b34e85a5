WITH years AS (
    SELECT line[1:6] AS stationid, try_cast(line[45:48] AS INT) AS obs_year, line
    FROM inventory_lines
    WHERE regexp_full_match(line[45:48], '[0-9]{4}')
    QUALIFY row_number() OVER (PARTITION BY line[1:6], line[45:48] ORDER BY line_id DESC) = 1
), offers AS (
    SELECT stationid, obs_year, obs_month,
           CASE WHEN length(line) >= 48 + 5 * obs_month
                THEN try_cast(regexp_extract(substring(line, 45 + 5 * obs_month, 4),
                                             '^ *([0-9]+) *\z', 1) AS BIGINT) END AS offered
    FROM (SELECT *, unnest(range(1, 13))::INT AS obs_month FROM years)
), holdings AS (
    SELECT stationid, year(obs_date)::INT AS obs_year, month(obs_date)::INT AS obs_month,
           count(DISTINCT ts) AS n_times
    FROM $_valid_weather
    GROUP BY ALL
)
SELECT stationid, obs_year, obs_month, offered, coalesce(n_times, 0) AS held,
       offered - held AS shortfall
FROM offers FULL JOIN holdings USING (stationid, obs_year, obs_month)
WHERE offered > 0 OR n_times > 0
