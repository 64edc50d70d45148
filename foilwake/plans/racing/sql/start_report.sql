WITH marked AS (
    SELECT *, speed IS NOT NULL AND event_time >= start_time - INTERVAL 10 SECOND AND event_time < start_time AS near
    FROM ({{started_points}})
)
SELECT race_number, boat, start_time, count(*) FILTER (near) AS approach_points,
    avg(speed) FILTER (near) AS approach_speed, max(event_time) FILTER (near) AS point_time,
    arg_max_null(speed, event_time) FILTER (near) AS speed,
    arg_max_null(distance_to_start, event_time) FILTER (near) AS distance_to_start,
    arg_max_null(CAST({{is_foiling}} AS BIGINT), event_time) FILTER (near) AS is_foiling
FROM marked
GROUP BY race_number, boat, start_time
