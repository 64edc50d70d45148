WITH points AS (
    UNPIVOT (SELECT * REPLACE (is_foiling::DOUBLE AS is_foiling, leg::DOUBLE AS leg) FROM ({{navigation_arrival_stream}}))
    ON avg_speed, avg_vmg, avg_heading, avg_true_wind_direction, avg_true_wind_speed, is_foiling, leg
    INTO NAME field VALUE value
)
SELECT boat, field, timestamp AS point_time, value
FROM points
WHERE boat <> '' AND timestamp >= {{as_of}} - INTERVAL 1 HOUR AND timestamp < {{as_of}}
QUALIFY row_number() OVER (PARTITION BY boat, field ORDER BY timestamp DESC, window_start DESC) = 1
