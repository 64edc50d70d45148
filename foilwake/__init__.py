"""Spark batch and streaming telemetry analytics for foiling race boats."""

__version__ = "0.1.0"
