WITH versions AS (
    SELECT * EXCLUDE (speed) FROM ({{track_points}})
    UNION ALL BY NAME
    SELECT * FROM ({{typed_logs}}) WHERE boat IS NOT NULL AND race_number IS NOT NULL AND event_time IS NOT NULL
)
SELECT boat, race_number, event_time, opponent, leg, speed_over_ground_value AS speed,
    true_wind_speed_value AS wind_speed, file_path,
    CASE WHEN file_path IS NULL THEN 'kept' WHEN count(sample_id) OVER point > 0 THEN 'replaced' ELSE 'inserted' END
        AS action
FROM versions
WINDOW point AS (PARTITION BY boat, race_number, event_time)
QUALIFY row_number() OVER (point ORDER BY file_path DESC NULLS LAST, line_no DESC) = 1
