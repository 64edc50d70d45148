SELECT operator_name, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, sum(increase) AS records,
    count(*) FILTER (value < previous) AS restarts, count(DISTINCT instance) AS workers, sum(increase) / 300 AS per_second
FROM ({{counter_steps}})
WHERE metric = 'flink_taskmanager_job_task_operator_numRecordsIn' AND previous IS NOT NULL
GROUP BY ALL
