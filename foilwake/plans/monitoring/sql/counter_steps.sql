SELECT *, lag(value) OVER (PARTITION BY {{series_key}} ORDER BY ts) AS previous,
    CASE WHEN value < previous THEN value ELSE value - previous END AS increase
FROM ({{metric_readings}})
