SELECT 'numeric' AS declared, unnest([
    'heading_value', 'gnss_position_altitude', 'gnss_position_latitude', 'gnss_position_longitude',
    'speed_over_ground_value', 'course_over_ground_value', 'true_wind_direction_value', 'true_wind_speed_value',
    'TWA', 'TWAvalue', 'race_course_course_axis', 'CWA', 'CWAvalue', 'VMG', 'VMC', 'X', 'Y', 'duration',
    'time_to_prev', 'distance_to_prev', 'speed_over_ground_calculated', 'distance_to_start', 'distance_derivative',
    'time_to_tack', 'time_to_gybe', 'time_to_turn', 'cumulative_VMG', 'Ydist'
]) AS field
UNION ALL SELECT 'text', unnest([
    'asset_id', 'timestamp', 'source', 'tstamp', 'boat', 'Yrolling', 'status', 'foiling', 'direction', 'bord',
    'class', 'turn', 'tack', 'gybe', 'maneuver', 'leg', 'race_number', 'opponent'
])
UNION ALL SELECT 'time', 'time'
