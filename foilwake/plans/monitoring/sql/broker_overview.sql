WITH latest AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, ts) AS window_start FROM ({{metric_readings}})
    QUALIFY row_number() OVER (PARTITION BY {{series_key}}, window_start ORDER BY ts DESC) = 1
)
SELECT 'messages_in' AS panel, NULL AS job, window_start, sum(value) AS value, count(*) AS series_count
FROM latest WHERE metric = 'kafka_messages_in_per_sec' GROUP BY window_start
UNION ALL
SELECT 'queue_time', job, window_start, sum(value), count(*)
FROM latest WHERE metric = 'kafka_request_queue_time_ms' GROUP BY job, window_start
UNION ALL
SELECT 'produce_latency', NULL, window_start, avg(value), count(*)
FROM latest WHERE metric = 'kafka_produce_request_latency_ms' GROUP BY window_start
