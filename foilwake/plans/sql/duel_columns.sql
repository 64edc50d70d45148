-- Select list of a duel window; the greatest recency marks the last event.
boat, race_number, opponent, max(event_time) AS timestamp, window_start, window_start + INTERVAL 1 SECOND AS window_end,
avg(speed_over_ground_value) AS avg_speed, avg(vmg) AS avg_vmg, avg(vmc) AS avg_vmc, avg(heading_value) AS avg_heading,
avg(true_wind_direction_value) AS avg_true_wind_direction, avg(true_wind_speed_value) AS avg_true_wind_speed,
avg(coalesce(twavalue, twa)) AS avg_twa, avg(coalesce(cwavalue, cwa)) AS avg_cwa,
arg_max(gnss_position_latitude, recency) AS latitude, arg_max(gnss_position_longitude, recency) AS longitude,
avg(gnss_position_latitude) AS avg_latitude, avg(gnss_position_longitude) AS avg_longitude,
max(CAST({{is_foiling}} AS BIGINT)) AS is_foiling, max({{leg_code}}) AS leg_number, arg_max(leg, recency) AS leg_name,
arg_max(distance_to_start, recency) AS distance_to_start, coalesce(sum(distance_to_prev), 0) AS distance_covered,
arg_max(direction, recency) AS direction, arg_max(bord, recency) AS bord, arg_max(maneuver, recency) AS maneuver
