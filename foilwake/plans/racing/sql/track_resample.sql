WITH steps AS (
    SELECT boat, race_number, epoch_us(event_time) AS micros, speed, last_value(leg IGNORE NULLS) OVER track AS known_leg,
        lead(epoch_us(event_time)) OVER track AS next_micros, lead(speed) OVER track AS next_speed
    FROM ({{track_points}})
    WHERE speed IS NOT NULL
    WINDOW track AS (PARTITION BY boat, race_number ORDER BY event_time)
), candidates AS (
    SELECT *, (CAST(floor(micros / 1e6) AS BIGINT) + unnest(range(6))) * 1000000 AS grid FROM steps
)
SELECT boat, race_number, make_timestamptz(grid) AS grid_time,
    CASE WHEN grid = micros THEN speed ELSE speed + (next_speed - speed) * (grid - micros) / (next_micros - micros) END
        AS speed,
    grid = micros AS measured, known_leg AS leg
FROM candidates
WHERE grid = micros OR (grid > micros AND grid < next_micros AND next_micros - micros <= 5000000)
