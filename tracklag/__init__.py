"""Load and analyse train delay and weather data with Spark."""
