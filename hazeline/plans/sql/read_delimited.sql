SELECT line, len(f)::INT AS n_fields, f AS fields FROM $_aqi_fields WHERE delivery = 'recent'
