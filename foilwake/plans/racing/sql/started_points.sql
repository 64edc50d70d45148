SELECT *, min(event_time) FILTER (leg = 'up1') OVER (PARTITION BY race_number) AS start_time
FROM ({{track_points}})
QUALIFY start_time IS NOT NULL
