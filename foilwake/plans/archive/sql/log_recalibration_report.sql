WITH versions AS (
    SELECT *, false AS exported FROM ({{track_points}})
    UNION ALL BY NAME
    SELECT *, true AS exported FROM ({{typed_logs}})
    QUALIFY row_number() OVER (PARTITION BY boat, race_number, event_time ORDER BY file_path DESC, line_no DESC) = 1
), pairs AS (
    SELECT boat, column_name, max(reading) FILTER (NOT exported) AS old, max(reading) FILTER (exported) AS new
    FROM versions UNPIVOT INCLUDE NULLS (reading FOR column_name IN (
        speed_over_ground_value, true_wind_speed_value, heading_value, true_wind_direction_value,
        gnss_position_latitude, gnss_position_longitude, twa
    ))
    GROUP BY boat, race_number, event_time, column_name
    HAVING count(*) = 2
), shifts AS (
    SELECT *,
        CASE WHEN column_name IN ('heading_value', 'true_wind_direction_value', 'gnss_position_longitude', 'twa')
            THEN new - old - 360 * floor((new - old + 180) / 360) ELSE new - old END AS shift
    FROM pairs
)
SELECT boat, column_name, count(*) AS points, count(*) FILTER (new <> old) AS changed,
    count(new) FILTER (old IS NULL) AS filled, count(old) FILTER (new IS NULL) AS erased,
    avg(shift) AS mean_shift, max(abs(shift)) AS largest_shift
FROM shifts
GROUP BY ALL
