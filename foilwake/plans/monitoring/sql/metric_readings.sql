SELECT {{series_key}}, ts, max(value) AS value FROM metric_samples WHERE isfinite(value) GROUP BY ALL
