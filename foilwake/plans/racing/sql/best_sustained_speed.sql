-- Means are compared to nine decimals, and the earliest of equally good spans is named.
WITH spans AS (
    SELECT *,
        CASE WHEN count(*) OVER span >= 10 AND min(event_time) OVER span <= event_time - INTERVAL 9 SECOND
            THEN avg(speed) OVER span END AS sustained
    FROM ({{track_points}})
    WHERE speed IS NOT NULL
    WINDOW span AS (PARTITION BY boat, race_number ORDER BY epoch_us(event_time) RANGE 9999999 PRECEDING)
)
SELECT boat, race_number, count(sustained) AS spans, max(sustained) AS best_speed,
    first(event_time ORDER BY round(sustained, 9) DESC, event_time) FILTER (sustained IS NOT NULL) AS end_time,
    max(speed) AS peak_speed
FROM spans
GROUP BY ALL
