"""Reusable DataFrame transformations for trip and weather data."""
