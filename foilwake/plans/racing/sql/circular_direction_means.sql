WITH vectors AS (
    SELECT boat, race_number, field, date_trunc('second', event_time) AS window_start, count(*) AS readings,
        avg(angle) AS arithmetic_mean, avg(sin(radians(angle))) AS east, avg(cos(radians(angle))) AS north
    FROM ({{track_points}}) UNPIVOT (angle FOR field IN (heading_value, true_wind_direction_value))
    WHERE angle BETWEEN 0 AND 360
    GROUP BY ALL
)
SELECT * EXCLUDE (east, north, length),
    CASE WHEN length >= 1e-9 THEN round((degrees(atan2(east, north)) + 360) % 360, 4) % 360 END AS circular_mean,
    CASE WHEN length >= 1e-9 THEN length ELSE 0 END AS steadiness
FROM (SELECT *, sqrt(east ^ 2 + north ^ 2) AS length FROM vectors)
