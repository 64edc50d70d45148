SELECT boat, race_number, {{leg_code}} AS leg_number, count(*) AS points,
    min(event_time) AS start_time, max(event_time) AS end_time, avg(speed) AS avg_speed, max(speed) AS max_speed,
    avg(vmg) AS avg_vmg, coalesce(sum(distance_to_prev), 0) AS distance_covered,
    count(*) FILTER ({{is_foiling}}) / count(*) AS foiling_share
FROM ({{track_points}})
WHERE leg_number BETWEEN 1 AND 9
GROUP BY ALL
