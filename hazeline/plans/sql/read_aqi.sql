SELECT line_id, cityname, ts, aqi FROM $_parsed_aqi WHERE delivery = 'recent'
