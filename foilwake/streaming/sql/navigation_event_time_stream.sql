WITH timed AS (
    SELECT *, date_trunc('second', text_time) AS window_start, max(text_time) OVER () AS newest FROM ({{boat_events}})
)
SELECT boat, max(text_time) AS timestamp, {{navigation_columns}}
FROM timed
WHERE window_start + INTERVAL 1 SECOND <= newest - INTERVAL 1 SECOND
GROUP BY boat, window_start
