"""DataFrame-based analyses of weather, air quality and the station network."""
