-- The pairs with one row per measure.
SELECT * FROM $_filled_values JOIN $fill_aqi USING (cityname, ts)
