SELECT boat, max(clock_time) AS timestamp, {{navigation_columns}}, count(*) AS events
FROM (SELECT *, max(clock_time) OVER () AS newest FROM ({{clocked_events}}) WHERE clock = 'timestamp')
WHERE coalesce(lateness < 0, true) AND window_start + INTERVAL 1 SECOND <= newest - INTERVAL 1 SECOND
GROUP BY boat, window_start
