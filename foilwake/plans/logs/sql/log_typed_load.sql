SELECT file_path, line_no, file_boat,
    asset_id, timestamp_text, source, heading_value, gnss_position_altitude, gnss_position_latitude,
    gnss_position_longitude, speed_over_ground_value, course_over_ground_value, true_wind_direction_value,
    true_wind_speed_value, event_time, tstamp, boat, twa, twavalue, race_course_course_axis, cwa, cwavalue, vmg, vmc,
    x, y, yrolling, duration, time_to_prev, distance_to_prev, speed_over_ground_calculated, status, foiling,
    direction, bord, class, turn, tack, gybe, maneuver, distance_to_start, distance_derivative, time_to_tack,
    time_to_gybe, time_to_turn, cumulative_vmg, leg, ydist, race_number, opponent,
    filled_cells - CAST(event_time IS NOT NULL AS BIGINT) - list_count([
        heading_value, gnss_position_altitude, gnss_position_latitude, gnss_position_longitude,
        speed_over_ground_value, course_over_ground_value, true_wind_direction_value, true_wind_speed_value, twa,
        twavalue, race_course_course_axis, cwa, cwavalue, vmg, vmc, x, y, duration, time_to_prev, distance_to_prev,
        speed_over_ground_calculated, distance_to_start, distance_derivative, time_to_tack, time_to_gybe,
        time_to_turn, cumulative_vmg, ydist
    ]) AS bad_cells
FROM ({{typed_logs}})
