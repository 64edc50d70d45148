-- The rows below the headers, with typed fields and the number of their non-empty typed cells.
WITH named AS (
    SELECT file_path, line_no, file_boat,
        nullif(cells[list_position(names, 'asset_id')], '') AS asset_id,
        nullif(cells[list_position(names, 'timestamp')], '') AS timestamp_text,
        nullif(cells[list_position(names, 'source')], '') AS source,
        nullif(cells[list_position(names, 'heading_value')], '') AS number_heading_value,
        nullif(cells[list_position(names, 'gnss_position_altitude')], '') AS number_gnss_position_altitude,
        nullif(cells[list_position(names, 'gnss_position_latitude')], '') AS number_gnss_position_latitude,
        nullif(cells[list_position(names, 'gnss_position_longitude')], '') AS number_gnss_position_longitude,
        nullif(cells[list_position(names, 'speed_over_ground_value')], '') AS number_speed_over_ground_value,
        nullif(cells[list_position(names, 'course_over_ground_value')], '') AS number_course_over_ground_value,
        nullif(cells[list_position(names, 'true_wind_direction_value')], '') AS number_true_wind_direction_value,
        nullif(cells[list_position(names, 'true_wind_speed_value')], '') AS number_true_wind_speed_value,
        nullif(cells[list_position(names, 'time')], '') AS raw_event_time,
        nullif(cells[list_position(names, 'tstamp')], '') AS tstamp,
        nullif(cells[list_position(names, 'boat')], '') AS boat,
        nullif(cells[list_position(names, 'TWA')], '') AS number_twa,
        nullif(cells[list_position(names, 'TWAvalue')], '') AS number_twavalue,
        nullif(cells[list_position(names, 'race_course_course_axis')], '') AS number_race_course_course_axis,
        nullif(cells[list_position(names, 'CWA')], '') AS number_cwa,
        nullif(cells[list_position(names, 'CWAvalue')], '') AS number_cwavalue,
        nullif(cells[list_position(names, 'VMG')], '') AS number_vmg,
        nullif(cells[list_position(names, 'VMC')], '') AS number_vmc,
        nullif(cells[list_position(names, 'X')], '') AS number_x,
        nullif(cells[list_position(names, 'Y')], '') AS number_y,
        nullif(cells[list_position(names, 'Yrolling')], '') AS yrolling,
        nullif(cells[list_position(names, 'duration')], '') AS number_duration,
        nullif(cells[list_position(names, 'time_to_prev')], '') AS number_time_to_prev,
        nullif(cells[list_position(names, 'distance_to_prev')], '') AS number_distance_to_prev,
        nullif(cells[list_position(names, 'speed_over_ground_calculated')], '') AS number_speed_over_ground_calculated,
        nullif(cells[list_position(names, 'status')], '') AS status,
        nullif(cells[list_position(names, 'foiling')], '') AS foiling,
        nullif(cells[list_position(names, 'direction')], '') AS direction,
        nullif(cells[list_position(names, 'bord')], '') AS bord,
        nullif(cells[list_position(names, 'class')], '') AS class,
        nullif(cells[list_position(names, 'turn')], '') AS turn,
        nullif(cells[list_position(names, 'tack')], '') AS tack,
        nullif(cells[list_position(names, 'gybe')], '') AS gybe,
        nullif(cells[list_position(names, 'maneuver')], '') AS maneuver,
        nullif(cells[list_position(names, 'distance_to_start')], '') AS number_distance_to_start,
        nullif(cells[list_position(names, 'distance_derivative')], '') AS number_distance_derivative,
        nullif(cells[list_position(names, 'time_to_tack')], '') AS number_time_to_tack,
        nullif(cells[list_position(names, 'time_to_gybe')], '') AS number_time_to_gybe,
        nullif(cells[list_position(names, 'time_to_turn')], '') AS number_time_to_turn,
        nullif(cells[list_position(names, 'cumulative_VMG')], '') AS number_cumulative_vmg,
        nullif(cells[list_position(names, 'leg')], '') AS leg,
        nullif(cells[list_position(names, 'Ydist')], '') AS number_ydist,
        nullif(cells[list_position(names, 'race_number')], '') AS race_number,
        nullif(cells[list_position(names, 'opponent')], '') AS opponent
    FROM ({{log_lines}})
    WHERE row_index >= 0
)
SELECT {{typed_columns}}, list_count(list_value(*COLUMNS('^(number|raw)_'))) AS filled_cells
FROM named
