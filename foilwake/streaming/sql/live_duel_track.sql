SELECT boat, race_number, opponent, date_trunc('second', timestamp) + INTERVAL 1 SECOND AS track_time, latitude, longitude
FROM ({{duel_race_stream}})
WHERE boat <> '' AND race_number <> '' AND opponent <> ''
    AND timestamp >= {{as_of}} - INTERVAL 3 MINUTE AND timestamp < {{as_of}}
QUALIFY row_number() OVER (
    PARTITION BY boat, race_number, opponent, track_time ORDER BY timestamp DESC, window_start DESC
) = 1
