WITH written AS (
    SELECT 'arrival' AS job, boat, window_start FROM ({{navigation_arrival_stream}})
    UNION ALL SELECT 'event_time', boat, window_start FROM ({{navigation_event_time_stream}})
    UNION ALL SELECT 'duel', boat, window_start FROM ({{duel_race_stream}})
)
SELECT job, boat, count(*) AS windows, min(window_start) AS first_window, max(window_start) AS last_window
FROM written
GROUP BY ALL
