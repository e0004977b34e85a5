SELECT today.cityname, (later.obs_date - today.obs_date)::INT AS horizon_days, count(*) AS n,
       avg((later.mean_aqi - today.mean_aqi) ^ 2) AS mse, var_pop(later.mean_aqi) AS label_variance
FROM $daily_aqi today
JOIN $daily_aqi later
  ON later.cityname = today.cityname AND later.obs_date - today.obs_date BETWEEN 1 AND 3
GROUP BY ALL
