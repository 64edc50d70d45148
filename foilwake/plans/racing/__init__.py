"""Race analytics computed from the telemetry archive."""
