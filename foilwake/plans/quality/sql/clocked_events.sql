-- Every event on each of its two clocks, with the seconds by which the watermark had passed its window.
WITH events AS ({{boat_events}}), clocked AS (
    SELECT *, 'timestamp' AS clock, text_time AS clock_time, 1000000 AS delay FROM events
    UNION ALL SELECT *, 'time', event_time, 1000 FROM events
)
SELECT *, date_trunc('second', clock_time) AS window_start,
    (max(epoch_us(clock_time)) OVER earlier - delay - epoch_us(window_start) - 1000000) / 1e6 AS lateness
FROM clocked
WHERE clock_time IS NOT NULL
WINDOW earlier AS (PARTITION BY clock ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
