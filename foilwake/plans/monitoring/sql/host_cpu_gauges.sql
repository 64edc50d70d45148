SELECT *,
    CASE WHEN metric = 'cpu_usage_system' THEN value ELSE value * 100 END AS percent,
    CASE WHEN value >= CASE WHEN metric = 'cpu_usage_system' THEN 80 ELSE 0.8 END THEN 'red' ELSE 'green' END AS band
FROM ({{current_readings}})
WHERE metric = 'flink_taskmanager_Status_JVM_CPU_Load' OR (metric = 'cpu_usage_system' AND cpu = 'cpu-total')
