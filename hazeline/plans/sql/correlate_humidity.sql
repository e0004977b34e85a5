SELECT cityname, count(*) AS n, avg(value) AS mean_humidity,
       CASE WHEN min(value) < max(value) AND min(aqi) < max(aqi) THEN corr(value, aqi) END AS cr
FROM (SELECT cityname, ts,
             least(100, 100 * exp(17.625::DOUBLE * dewpt / (243.04::DOUBLE + dewpt)
                                  - 17.625::DOUBLE * temp / (243.04::DOUBLE + temp))) AS value
      FROM weather_obs
      WHERE temp BETWEEN -90 AND 60 AND dewpt BETWEEN -90 AND 60)
JOIN $_valid_aqi USING (cityname, ts)
GROUP BY cityname
