"""Spark jobs that load, validate, migrate and analyse readings from a weather-station network."""

__version__ = "0.1.0"
