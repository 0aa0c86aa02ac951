"""Reports on the cleaned tables: punctuality, weather, festivals and the network."""
