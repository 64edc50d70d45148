WITH clocked AS (
    SELECT message_id, unnest(['timestamp', 'time']) AS clock, unnest([text_time, event_time]) AS moment
    FROM ({{boat_events}})
), followed AS (
    SELECT *, max(moment) OVER (
        PARTITION BY clock ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest
    FROM clocked
    WHERE moment IS NOT NULL
), tried AS (
    SELECT *, unnest([1, 1000, 2000, 5000, 10000, 30000, 60000, 300000]) AS millis FROM followed
)
SELECT clock, millis / 1000 AS delay_seconds,
    count(*) FILTER (date_trunc('second', moment) + INTERVAL 1 SECOND <= newest - to_milliseconds(millis)) AS late_events,
    count(*) AS events, late_events / events AS late_share
FROM tried
GROUP BY clock, millis
