WITH steps AS (
    SELECT boat, race_number, event_time, lag(event_time) OVER track AS previous_time,
        lag(gnss_position_latitude) OVER track AS lat_a, lag(gnss_position_longitude) OVER track AS lon_a,
        gnss_position_latitude AS lat_b, gnss_position_longitude AS lon_b
    FROM ({{track_points}})
    WHERE {{valid_position}}
    WINDOW track AS (PARTITION BY boat, race_number ORDER BY event_time)
)
SELECT boat, race_number, event_time, previous_time, lat_b AS latitude, lon_b AS longitude, {{metres_apart}} AS metres,
    metres / ((epoch_us(event_time) - epoch_us(previous_time)) / 1e6) * 3600 / 1852 AS knots
FROM steps
WHERE knots > 60
