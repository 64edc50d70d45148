WITH fixes AS (
    SELECT boat, race_number, opponent, date_trunc('second', event_time) AS window_start, {{leg_code}} AS leg_code,
        gnss_position_latitude AS lat, gnss_position_longitude AS lon, speed_over_ground_value AS speed
    FROM ({{boat_events}})
    WHERE event_time IS NOT NULL AND {{valid_position}} AND boat <> '' AND race_number <> '' AND opponent <> ''
    QUALIFY row_number() OVER (
        PARTITION BY boat, race_number, opponent, window_start ORDER BY event_time DESC, message_id DESC
    ) = 1
), pairs AS (
    SELECT race_number, a.boat AS boat_a, b.boat AS boat_b, window_start, a.lat AS lat_a, a.lon AS lon_a,
        b.lat AS lat_b, b.lon AS lon_b, a.speed AS speed_a, b.speed AS speed_b, a.leg_code AS leg_a, b.leg_code AS leg_b
    FROM fixes a JOIN fixes b USING (race_number, window_start)
    WHERE a.boat < b.boat AND a.opponent = b.boat AND b.opponent = a.boat
)
SELECT race_number, boat_a, boat_b, window_start, {{metres_apart}} AS metres, speed_a, speed_b, leg_a, leg_b FROM pairs
