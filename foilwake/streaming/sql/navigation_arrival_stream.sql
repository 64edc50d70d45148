SELECT boat, max(event_time) AS timestamp, {{navigation_columns}}
FROM (SELECT *, date_trunc('second', ingest_time) AS window_start FROM ({{boat_events}}))
GROUP BY boat, window_start
