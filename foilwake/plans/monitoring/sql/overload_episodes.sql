WITH marked AS (
    SELECT *, NOT coalesce(lag(red) OVER series AND ts <= lag(ts) OVER series + INTERVAL 5 MINUTE, false) AS opens
    FROM ({{load_readings}})
    WINDOW series AS (PARTITION BY {{series_key}} ORDER BY ts)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {{series_key}} ORDER BY ts) AS episode FROM marked WHERE red
)
SELECT {{series_key}}, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, {{worst_reading}} AS worst
FROM numbered
GROUP BY {{series_key}}, episode
