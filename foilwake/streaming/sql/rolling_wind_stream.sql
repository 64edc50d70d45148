WITH kept AS (
    SELECT boat, event_time, true_wind_speed_value AS wind, max(event_time) OVER () AS newest
    FROM ({{boat_events}})
    WHERE boat <> '' AND event_time IS NOT NULL AND true_wind_speed_value BETWEEN 0 AND 60
), placed AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, event_time) - to_seconds(unnest(range(0, 30, 5))) AS window_start FROM kept
)
SELECT boat, window_start, window_start + INTERVAL 30 SECOND AS window_end,
    count(*) AS readings, avg(wind) AS avg_wind_speed, max(wind) AS gust, min(wind) AS lull
FROM placed
WHERE window_end <= newest - INTERVAL 1 SECOND
GROUP BY ALL
