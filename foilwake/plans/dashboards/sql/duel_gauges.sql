WITH gauges(field, prefix, minutes) AS (
    VALUES ('avg_true_wind_speed', 'Velocità vento ', 5), ('avg_speed', 'Velocità ', 10), ('avg_vmg', 'VMG ', 10),
        ('is_foiling', '', 60)
)
SELECT boat, race_number, opponent, field, prefix || boat AS title, point_time, value,
    CASE field
        WHEN 'is_foiling' THEN CASE value WHEN 0 THEN 'Displacement' WHEN 1 THEN 'Foiling' END
        WHEN 'avg_true_wind_speed' THEN CASE WHEN value < 80 THEN 'green' ELSE 'red' END
        ELSE CASE WHEN value < 20 THEN 'green' WHEN value < 50 THEN 'orange' ELSE 'red' END
    END AS display
FROM ({{current_points}}) JOIN gauges USING (field)
WHERE measurement = 'BoatvsBoat' AND boat IS NOT NULL AND opponent IS NOT NULL
    AND point_time >= {{as_of}} - to_minutes(gauges.minutes) AND point_time < {{as_of}}
QUALIFY row_number() OVER (PARTITION BY boat, race_number, opponent, field ORDER BY point_time DESC) = 1
