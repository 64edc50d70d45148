"""Models trained on the telemetry archive."""
