"""Daily taxi trip metrics and weather data."""
