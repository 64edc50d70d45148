SELECT {{series_key}},
    CASE metric
        WHEN 'kafka_messages_in_per_sec' THEN topic
        WHEN 'prometheus_tsdb_head_series' THEN 'Time Series Count'
        ELSE operator_name
    END AS legend,
    ts, value
FROM ({{metric_readings}})
WHERE metric IN (
    'kafka_messages_in_per_sec', 'flink_taskmanager_job_task_operator_numRecordsIn', 'prometheus_tsdb_head_series'
)
