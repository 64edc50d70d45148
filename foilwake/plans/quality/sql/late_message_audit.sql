SELECT clock, boat, count(*) AS events, count(*) FILTER (lateness >= 0) AS late_events,
    count(DISTINCT window_start) FILTER (lateness >= 0) AS late_windows,
    max(lateness) FILTER (lateness >= 0) AS worst_seconds
FROM ({{clocked_events}})
GROUP BY ALL
