SELECT least(boat, opponent) AS boat_a, greatest(boat, opponent) AS boat_b, race_number, boat, point_time, value AS speed
FROM ({{current_points}})
WHERE measurement = 'BoatvsBoat' AND field = 'avg_speed' AND boat IS NOT NULL AND opponent IS NOT NULL
    AND point_time >= {{as_of}} - INTERVAL 1 HOUR AND point_time < {{as_of}}
