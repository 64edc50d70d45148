WITH starters AS (
    SELECT race_number, boat, start_time,
        min(event_time) FILTER (leg = 'postrace' AND event_time > start_time) AS finish_time
    FROM ({{started_points}})
    GROUP BY race_number, boat, start_time
    HAVING bool_or(leg = 'up1')
)
SELECT *, (epoch_us(finish_time) - epoch_us(start_time)) / 1e6 AS elapsed_seconds,
    CASE WHEN finish_time IS NOT NULL THEN rank() OVER (PARTITION BY race_number ORDER BY finish_time) END AS place,
    (epoch_us(finish_time) - epoch_us(min(finish_time) OVER (PARTITION BY race_number))) / 1e6 AS behind_seconds
FROM starters
