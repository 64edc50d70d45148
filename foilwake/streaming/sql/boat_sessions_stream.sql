WITH kept AS (
    SELECT *, max(event_time) OVER () AS newest,
        event_time > lag(event_time) OVER (PARTITION BY boat ORDER BY event_time) + INTERVAL 60 SECOND AS opens
    FROM ({{boat_events}})
    WHERE boat <> '' AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY boat ORDER BY event_time) AS spell FROM kept
)
SELECT boat, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS events,
    coalesce(sum(distance_to_prev), 0) AS distance_covered, max({{leg_code}}) AS furthest_leg
FROM numbered
GROUP BY boat, spell
HAVING end_time + INTERVAL 61 SECOND <= max(newest)
