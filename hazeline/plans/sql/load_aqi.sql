SELECT cityname, ts, aqi FROM $_loaded_aqi WHERE delivery = 'recent'
