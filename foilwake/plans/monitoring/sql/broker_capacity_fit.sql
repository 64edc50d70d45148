WITH observations AS (
    SELECT job, instance, ts,
        fsum(value) FILTER (metric = 'kafka_messages_in_per_sec') AS rate,
        favg(value) FILTER (metric = 'kafka_produce_request_latency_ms') AS latency
    FROM ({{metric_readings}})
    GROUP BY ALL
), lines AS (
    SELECT job, instance, count(*) AS observations, max(rate) AS max_rate,
        count(*) >= 3 AND min(rate) < max(rate) AS fits, min(latency) = max(latency) AS flat,
        regr_slope(latency, rate) AS a, regr_intercept(latency, rate) AS b, regr_r2(latency, rate) AS r2
    FROM observations
    WHERE rate IS NOT NULL AND latency IS NOT NULL
    GROUP BY job, instance
)
SELECT job, instance, observations, max_rate, CASE WHEN fits THEN CASE WHEN flat THEN 0 ELSE a END END AS slope,
    CASE WHEN fits THEN b END AS intercept, CASE WHEN fits AND NOT flat THEN r2 END AS r_squared
FROM lines
