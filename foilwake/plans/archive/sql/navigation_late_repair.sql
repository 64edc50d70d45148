WITH timed AS (
    SELECT *, date_trunc('second', event_time) AS window_start,
        ingest_time < least(TIMESTAMPTZ '2026-05-10 00:00:00+00', window_start + INTERVAL 2 SECOND) AS punctual
    FROM ({{archive_samples}})
    WHERE event_time IS NOT NULL
)
SELECT boat, max(event_time) AS timestamp, {{navigation_columns}}, count(*) AS samples,
    CASE WHEN bool_and(punctual) THEN 'kept' WHEN bool_or(punctual) THEN 'revised' ELSE 'inserted' END AS action
FROM timed
GROUP BY boat, window_start
