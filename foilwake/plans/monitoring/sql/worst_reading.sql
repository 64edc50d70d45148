CASE WHEN metric = 'flink_taskmanager_Status_JVM_CPU_Load' THEN max(value) ELSE min(value) END
