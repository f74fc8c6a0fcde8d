"""Taxi-trip analytics on PySpark: data quality, weather, features, duration models and routing."""

__version__ = "0.1.0"
