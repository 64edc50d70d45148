WITH marked AS (
    SELECT *,
        NOT coalesce(lag(flying) OVER track
            AND event_time <= lag(event_time) OVER track + INTERVAL 2 SECOND, false) AS opens,
        coalesce(NOT lead(flying) OVER track
            AND lead(event_time) OVER track <= event_time + INTERVAL 2 SECOND, false) AS lands
    FROM (SELECT *, {{is_foiling}} AS flying FROM ({{track_points}}) WHERE foiling <> '')
    WINDOW track AS (PARTITION BY boat, race_number ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY boat, race_number ORDER BY event_time) AS run
    FROM marked
    WHERE flying
)
SELECT boat, race_number, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS points,
    coalesce(sum(distance_to_prev), 0) AS distance_covered, max(speed) AS max_speed, bool_or(lands) AS touchdown
FROM numbered
GROUP BY boat, race_number, run
