"""Models that predict air quality from weather data."""
