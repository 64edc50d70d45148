-- Every sample once, with null in place of NaN and the infinities.
WITH marked AS (
    SELECT DISTINCT sample_id, ingest_time, event_time,
        asset_id, timestamp_text, source, tstamp, boat, yrolling, status, foiling, direction, bord, class, turn, tack,
        gybe, maneuver, leg, race_number, opponent,
        COLUMNS('^(heading_value|gnss_position_altitude|gnss_position_latitude|gnss_position_longitude|speed_over_ground_value'
            || '|course_over_ground_value|true_wind_direction_value|true_wind_speed_value|twa|twavalue'
            || '|race_course_course_axis|cwa|cwavalue|vmg|vmc|x|y|duration|time_to_prev|distance_to_prev'
            || '|speed_over_ground_calculated|distance_to_start|distance_derivative|time_to_tack'
            || '|time_to_gybe|time_to_turn|cumulative_vmg|ydist)$') AS "number_\1"
    FROM boat_telemetry
)
SELECT COLUMNS(lambda name: NOT starts_with(name, 'number_')),
    CASE WHEN isfinite(COLUMNS('^number_(.*)')) THEN COLUMNS('^number_(.*)') END AS "\1"
FROM marked
