SELECT {{series_key}}, time_bucket(INTERVAL 2 MINUTE, ts) AS window_start, count(*) AS readings, {{worst_reading}} AS worst
FROM ({{load_readings}})
GROUP BY {{series_key}}, window_start
HAVING count(*) >= 2 AND bool_and(red)
