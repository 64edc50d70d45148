-- Select list of a navigation window, grouped by boat and window_start.
window_start, window_start + INTERVAL 1 SECOND AS window_end,
avg(vmc) AS avg_speed, avg(vmg) AS avg_vmg, avg(heading_value) AS avg_heading,
avg(true_wind_direction_value) AS avg_true_wind_direction, avg(true_wind_speed_value) AS avg_true_wind_speed,
max(CAST({{is_foiling}} AS BIGINT)) AS is_foiling, max({{leg_code}}) AS leg
