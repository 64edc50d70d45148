WITH marked AS (
    SELECT *,
        NOT coalesce(maneuver = lag(maneuver) OVER track
            AND event_time <= lag(event_time) OVER track + INTERVAL 2 SECOND, false) AS opens,
        avg(speed) OVER (track RANGE BETWEEN 5000000 PRECEDING AND 1 PRECEDING) AS speed_before,
        avg(speed) OVER (track RANGE BETWEEN 1 FOLLOWING AND 5000000 FOLLOWING) AS speed_after
    FROM ({{track_points}})
    WINDOW track AS (PARTITION BY boat, race_number ORDER BY epoch_us(event_time))
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY boat, race_number ORDER BY event_time) AS run FROM marked
)
SELECT boat, race_number, maneuver, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS points,
    arg_min_null(speed_before, event_time) AS entry_speed, min(speed) AS min_speed,
    arg_max_null(speed_after, event_time) AS exit_speed, bool_and({{is_foiling}}) AS stayed_foiling
FROM numbered
WHERE maneuver IN ('tack', 'gybe')
GROUP BY boat, race_number, maneuver, run
