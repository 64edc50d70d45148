SELECT boat, race_number, event_time AS gap_start, lead(event_time) OVER track AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS seconds,
    CAST(floor(epoch(gap_end)) - floor(epoch(gap_start)) - 1 AS BIGINT) AS empty_windows, leg
FROM ({{track_points}})
WINDOW track AS (PARTITION BY boat, race_number ORDER BY event_time)
QUALIFY "seconds" > 1
