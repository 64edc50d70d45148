SELECT *,
    CASE metric
        WHEN 'kafka_network_processor_avg_idle_percent' THEN value < 10
        WHEN 'flink_taskmanager_Status_JVM_CPU_Load' THEN value >= 0.9
        WHEN 'cpu_usage_idle' THEN value <= 10
    END AS red
FROM ({{metric_readings}})
WHERE red IS NOT NULL
