WITH timed AS (
    SELECT *, date_trunc('second', event_time) AS window_start, max(event_time) OVER () AS newest FROM ({{boat_events}})
)
SELECT boat, window_start, window_start + INTERVAL 1 SECOND AS window_end,
    avg(speed_over_ground_value) AS avg_speed, avg(vmg) AS avg_vmg, avg(heading_value) AS avg_heading,
    avg(true_wind_speed_value) AS avg_true_wind_speed, avg(true_wind_direction_value) AS avg_true_wind_direction,
    max(CAST({{is_foiling}} AS BIGINT)) AS is_foiling, max({{leg_code}}) AS leg
FROM timed
WHERE boat <> '' AND speed_over_ground_value BETWEEN 0 AND 60 AND true_wind_speed_value BETWEEN 0 AND 60
    AND heading_value BETWEEN 0 AND 360 AND true_wind_direction_value BETWEEN 0 AND 360
    AND window_start + INTERVAL 1 SECOND <= newest - INTERVAL 1 MILLISECOND
GROUP BY boat, window_start
