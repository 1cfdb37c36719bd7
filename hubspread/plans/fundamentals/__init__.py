"""Load, weather, wind, solar and outages."""
