SELECT boat, row_number() OVER (ORDER BY boat) AS position,
    bool_or(measurement = 'navigazione' AND point_time >= {{as_of}} - INTERVAL 3 HOUR AND point_time < {{as_of}}) AS active
FROM ({{current_points}})
WHERE boat IS NOT NULL
GROUP BY boat
