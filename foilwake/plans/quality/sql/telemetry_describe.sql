WITH cells AS (
    -- One row of nulls that is not counted gives every field a group.
    FROM (
        SELECT *, true AS counted FROM ({{archive_samples}}) WHERE {{is_racing}}
        UNION ALL BY NAME SELECT NULL AS counted
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        heading_value, gnss_position_altitude, gnss_position_latitude, gnss_position_longitude,
        speed_over_ground_value, course_over_ground_value, true_wind_direction_value, true_wind_speed_value, twa,
        twavalue, race_course_course_axis, cwa, cwavalue, vmg, vmc, x, y, duration, time_to_prev, distance_to_prev,
        speed_over_ground_calculated, distance_to_start, distance_derivative, time_to_tack, time_to_gybe,
        time_to_turn, cumulative_vmg, ydist
    ))
), summed AS (
    SELECT column_name, count(value) AS value_count, count(counted) - count(value) AS null_count,
        avg(value) AS mean_value, stddev_samp(value) AS std_value,
        list(value ORDER BY value) FILTER (value IS NOT NULL) AS in_order
    FROM cells
    GROUP BY ALL
)
SELECT * EXCLUDE (in_order), in_order[1] AS min_value,
    in_order[CAST(floor(0.25 * (value_count - 1) + 1.5) AS BIGINT)] AS p25,
    in_order[CAST(floor(0.5 * (value_count - 1) + 1.5) AS BIGINT)] AS p50,
    in_order[CAST(floor(0.75 * (value_count - 1) + 1.5) AS BIGINT)] AS p75,
    in_order[-1] AS max_value
FROM summed
