SELECT boat, count(*) AS events, max(event_time) AS last_time,
    arg_max(speed_over_ground_value, recency) FILTER (speed_over_ground_value BETWEEN 0 AND 60) AS speed,
    arg_max(heading_value, recency) FILTER (heading_value BETWEEN 0 AND 360) AS heading,
    arg_max(race_number, recency) FILTER (race_number <> '') AS race_number,
    arg_max(leg, recency) FILTER (leg <> '') AS leg,
    arg_max(gnss_position_latitude, recency) FILTER ({{valid_position}}) AS latitude,
    arg_max(gnss_position_longitude, recency) FILTER ({{valid_position}}) AS longitude
FROM (SELECT *, row_number() OVER (ORDER BY event_time, message_id) AS recency FROM ({{boat_events}}))
WHERE boat <> '' AND event_time IS NOT NULL
GROUP BY boat
