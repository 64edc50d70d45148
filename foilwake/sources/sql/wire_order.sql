-- The declared fields in the order of the wire format.
[
    'asset_id', 'timestamp', 'source', 'heading_value', 'gnss_position_altitude', 'gnss_position_latitude',
    'gnss_position_longitude', 'speed_over_ground_value', 'course_over_ground_value', 'true_wind_direction_value',
    'true_wind_speed_value', 'time', 'tstamp', 'boat', 'TWA', 'TWAvalue', 'race_course_course_axis', 'CWA',
    'CWAvalue', 'VMG', 'VMC', 'X', 'Y', 'Yrolling', 'duration', 'time_to_prev', 'distance_to_prev',
    'speed_over_ground_calculated', 'status', 'foiling', 'direction', 'bord', 'class', 'turn', 'tack', 'gybe',
    'maneuver', 'distance_to_start', 'distance_derivative', 'time_to_tack', 'time_to_gybe', 'time_to_turn',
    'cumulative_VMG', 'leg', 'Ydist', 'race_number', 'opponent'
]
