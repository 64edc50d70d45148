SELECT boat, CAST(floor(true_wind_speed_value / 2) * 2 AS BIGINT) AS wind_bin,
    CAST(floor(abs(coalesce(twavalue, twa)) / 10) * 10 AS BIGINT) AS angle_bin,
    count(*) AS points, avg(speed) AS avg_speed, quantile_cont(speed, 0.9) AS target_speed
FROM ({{track_points}})
WHERE {{is_racing}} AND speed IS NOT NULL AND true_wind_speed_value BETWEEN 0 AND 60
    AND abs(coalesce(twavalue, twa)) <= 180
GROUP BY ALL
