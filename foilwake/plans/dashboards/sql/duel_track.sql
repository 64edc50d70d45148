SELECT boat, race_number, opponent, date_trunc('second', point_time) + INTERVAL 1 SECOND AS track_time,
    arg_max(value, point_time) FILTER (field = 'latitude') AS latitude,
    arg_max(value, point_time) FILTER (field = 'longitude') AS longitude
FROM ({{current_points}})
WHERE measurement = 'BoatvsBoat' AND field IN ('latitude', 'longitude') AND boat IS NOT NULL AND opponent IS NOT NULL
    AND point_time >= {{as_of}} - INTERVAL 3 MINUTE AND point_time < {{as_of}}
GROUP BY ALL
