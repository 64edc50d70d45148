-- The messages that hold one JSON object, with typed fields; text_time is the timestamp member as a time.
WITH objects AS MATERIALIZED (
    SELECT * FROM boat_messages WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), members AS (
    SELECT message_id, ingest_time, payload,
        payload->>'asset_id' AS asset_id, payload->>'timestamp' AS timestamp_text, payload->>'source' AS source,
        payload->>'heading_value' AS number_heading_value,
        payload->>'gnss_position_altitude' AS number_gnss_position_altitude,
        payload->>'gnss_position_latitude' AS number_gnss_position_latitude,
        payload->>'gnss_position_longitude' AS number_gnss_position_longitude,
        payload->>'speed_over_ground_value' AS number_speed_over_ground_value,
        payload->>'course_over_ground_value' AS number_course_over_ground_value,
        payload->>'true_wind_direction_value' AS number_true_wind_direction_value,
        payload->>'true_wind_speed_value' AS number_true_wind_speed_value, payload->>'time' AS raw_event_time,
        payload->>'tstamp' AS tstamp, payload->>'boat' AS boat, payload->>'TWA' AS number_twa,
        payload->>'TWAvalue' AS number_twavalue,
        payload->>'race_course_course_axis' AS number_race_course_course_axis, payload->>'CWA' AS number_cwa,
        payload->>'CWAvalue' AS number_cwavalue, payload->>'VMG' AS number_vmg, payload->>'VMC' AS number_vmc,
        payload->>'X' AS number_x, payload->>'Y' AS number_y, payload->>'Yrolling' AS yrolling,
        payload->>'duration' AS number_duration, payload->>'time_to_prev' AS number_time_to_prev,
        payload->>'distance_to_prev' AS number_distance_to_prev,
        payload->>'speed_over_ground_calculated' AS number_speed_over_ground_calculated, payload->>'status' AS status,
        payload->>'foiling' AS foiling, payload->>'direction' AS direction, payload->>'bord' AS bord,
        payload->>'class' AS class, payload->>'turn' AS turn, payload->>'tack' AS tack, payload->>'gybe' AS gybe,
        payload->>'maneuver' AS maneuver, payload->>'distance_to_start' AS number_distance_to_start,
        payload->>'distance_derivative' AS number_distance_derivative,
        payload->>'time_to_tack' AS number_time_to_tack, payload->>'time_to_gybe' AS number_time_to_gybe,
        payload->>'time_to_turn' AS number_time_to_turn, payload->>'cumulative_VMG' AS number_cumulative_vmg,
        payload->>'leg' AS leg, payload->>'Ydist' AS number_ydist, payload->>'race_number' AS race_number,
        payload->>'opponent' AS opponent
    FROM objects
)
SELECT {{typed_columns}},
    CASE WHEN regexp_full_match(timestamp_text, {{time_pattern}})
        THEN TRY_CAST(timestamp_text AS TIMESTAMPTZ) END AS text_time
FROM members
