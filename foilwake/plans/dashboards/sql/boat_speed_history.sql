SELECT boat, point_time, arg_max(value, write_id) AS speed
FROM ({{current_points}})
WHERE measurement = 'navigazione' AND field = 'avg_speed' AND boat IS NOT NULL
    AND point_time >= {{as_of}} - INTERVAL 1 HOUR AND point_time < {{as_of}}
GROUP BY ALL
