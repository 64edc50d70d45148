WITH spans AS (
    SELECT *, count(*) OVER span AS readings, min(ts) OVER span AS first_ts, list(increase) OVER span AS increases
    FROM ({{counter_steps}})
    WHERE metric IN ('internal_write_metrics_written', 'internal_write_write_time_ns') AND output = 'influxdb_v2'
    WINDOW span AS (PARTITION BY {{series_key}} ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING)
)
SELECT {{series_key}}, ts, readings,
    list_sum(increases[2:]) / ((epoch_us(ts) - epoch_us(first_ts)) / 1e6)
        / CASE WHEN metric = 'internal_write_write_time_ns' THEN 1e9 ELSE 1 END AS rate
FROM spans
WHERE readings >= 2
