WITH shown AS (
    SELECT
        CASE metric
            WHEN 'kafka_network_processor_avg_idle_percent' THEN 'broker_idle'
            WHEN 'flink_taskmanager_Status_JVM_CPU_Load' THEN 'worker_load'
            WHEN 'cpu_usage_idle' THEN 'store_cpu'
        END AS panel,
        * EXCLUDE (metric) REPLACE (CASE WHEN metric = 'cpu_usage_idle' THEN 100 - value ELSE value END AS value)
    FROM ({{current_readings}})
)
SELECT *,
    CASE panel
        WHEN 'broker_idle' THEN CASE WHEN value < 10 THEN 'red' WHEN value < 20 THEN 'yellow' ELSE 'green' END
        WHEN 'worker_load' THEN CASE WHEN value >= 0.9 THEN 'red' WHEN value >= 0.7 THEN 'yellow' ELSE 'green' END
        ELSE CASE WHEN value >= 90 THEN 'red' WHEN value >= 80 THEN 'yellow' ELSE 'green' END
    END AS band
FROM shown
WHERE panel IS NOT NULL
