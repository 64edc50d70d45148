SELECT measurement, boat, race_number, opponent, field,
    time_bucket(INTERVAL 10 SECOND, point_time) + INTERVAL 10 SECOND AS window_end,
    arg_max(value, point_time) AS last_value, min(value) AS min_value, max(value) AS max_value, count(*) AS points
FROM ({{current_points}})
GROUP BY ALL
