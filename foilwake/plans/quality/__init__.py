"""Data quality reports on decoding errors, validation failures, late events and value distributions."""
