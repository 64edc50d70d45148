WITH fixes AS (
    SELECT boat, race_number, date_trunc('second', event_time) AS window_start,
        arg_max(gnss_position_latitude, event_time) AS lat, arg_max(gnss_position_longitude, event_time) AS lon
    FROM ({{track_points}})
    WHERE {{valid_position}} AND NOT (gnss_position_latitude = 0 AND gnss_position_longitude = 0)
    GROUP BY ALL
), pairs AS (
    SELECT window_start, a.boat AS boat_a, a.race_number AS race_a, b.boat AS boat_b, b.race_number AS race_b,
        a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b
    FROM fixes a JOIN fixes b USING (window_start)
    WHERE a.boat < b.boat
)
SELECT window_start, boat_a, race_a, boat_b, race_b, {{metres_apart}} AS metres FROM pairs WHERE metres <= 50
