WITH RECURSIVE points AS MATERIALIZED (
    SELECT boat, race_number, event_time, speed, true_wind_speed_value AS wind, row_number() OVER track AS place,
        exp((epoch_us(lag(event_time) OVER track) - epoch_us(event_time)) / 3e6) AS w
    FROM ({{track_points}})
    WHERE speed IS NOT NULL AND true_wind_speed_value BETWEEN 0 AND 60
    WINDOW track AS (PARTITION BY boat, race_number ORDER BY event_time)
), damped AS (
    SELECT boat, race_number, event_time, place, speed, wind FROM points WHERE place = 1
    UNION ALL
    SELECT p.boat, p.race_number, p.event_time, p.place, w * d.speed + (1 - w) * p.speed, w * d.wind + (1 - w) * p.wind
    FROM damped d JOIN points p ON p.boat = d.boat AND p.race_number = d.race_number AND p.place = d.place + 1
)
SELECT boat, race_number, event_time, speed AS damped_speed, wind AS damped_wind_speed FROM damped
