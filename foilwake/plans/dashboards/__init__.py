"""The time-series store populated from the result topics, and the dashboard panels that query it."""
