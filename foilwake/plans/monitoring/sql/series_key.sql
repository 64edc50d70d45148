metric, job, instance, topic, host, cpu, output, operator_name, request_type
