SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    CAST(floor(gnss_position_latitude * 512) AS BIGINT) AS lat_cell,
    CAST(floor(gnss_position_longitude * 512) AS BIGINT) AS lon_cell,
    count(*) AS samples, count(DISTINCT boat) AS boats, avg(true_wind_speed_value) AS avg_wind_speed,
    min(true_wind_speed_value) AS min_wind_speed, max(true_wind_speed_value) AS max_wind_speed
FROM ({{archive_samples}})
WHERE event_time IS NOT NULL AND {{valid_position}} AND NOT (gnss_position_latitude = 0 AND gnss_position_longitude = 0)
    AND true_wind_speed_value BETWEEN 0 AND 60
GROUP BY ALL
