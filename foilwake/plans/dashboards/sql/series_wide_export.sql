WITH wide AS (
    PIVOT (SELECT * FROM ({{current_points}}) WHERE measurement = 'BoatvsBoat')
    ON field IN (
        'avg_speed', 'avg_vmg', 'avg_vmc', 'avg_heading', 'avg_true_wind_direction', 'avg_true_wind_speed', 'avg_twa',
        'avg_cwa', 'latitude', 'longitude', 'avg_latitude', 'avg_longitude', 'is_foiling', 'leg_number',
        'distance_to_start', 'distance_covered'
    )
    USING max(value)
    GROUP BY boat, race_number, opponent, point_time
)
SELECT * FROM wide WHERE list_count(list_value(*COLUMNS(* EXCLUDE (boat, race_number, opponent, point_time)))) > 0
